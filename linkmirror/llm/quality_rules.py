"""Judges documents by rules that vote, weighted by how reliable each one proves to be.

A rule votes for or against a document or abstains.  How often each rule is
right is not known, nor which documents are bad; expectation-maximisation
estimates both from how the votes agree.  A document is kept if its posterior
probability of being good is at least one half, so an unreliable rule cannot
reject what better ones speak for.

Everything that touches documents is a column expression.  The estimation
itself runs over the counts of the vote patterns, of which there are at most
three to the power of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmirror.sources.tables import new_run_folder, write_table

#: When a rule votes against a document and when for it; it abstains otherwise.
RULES: dict[str, tuple[str, str]] = {
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "repeated_phrases": ("n_repeat_words > 0.2 * n_words", "false"),
    "repeated_lines": ("n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines", "false"),
    "capitals": ("n_capitals > 0.3 * word_chars", "false"),
    "shouting": ("n_shouts > 0.1 * n_words", "false"),
    "word_length": ("word_chars not between 2 * n_words and 15 * n_words", "false"),
    "prose": ("n_stops = 0 and n_words >= 60",
              "n_stops between 0.01 * n_words and 0.5 * n_words and n_symbols <= 0.05 * n_words"
              " and n_capitals < 0.2 * word_chars and n_repeat_words <= 0.2 * n_words"),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each step binds what the next ones use several times, so nothing is computed twice.
# Repeated words: sort the hashes of all 5-word windows with their places, keep the places of
# equal neighbours, and add up what each window covers before the next one begins.
_MEASURE = r"""
transform(transform(transform(transform(
  array(coalesce(text, '')),
  t -> struct(t, split(btrim(t, ' \t\n\u000B\u000C\r'), '[\\x20\\x09-\\x0D]+') as words)),
  d -> struct(d.t, if(d.words[0] = '', 0, size(d.words)) as n, d.words,
              filter(split(d.t, '\n'), line -> btrim(line, ' \t\n\u000B\u000C\r') != '') as lines)),
  d -> struct(d.t, d.n, d.lines, if(d.n < 5, cast(array() as array<bigint>), transform(sequence(0, d.n - 5), i ->
    xxhash64(d.words[i], d.words[i + 1], d.words[i + 2], d.words[i + 3], d.words[i + 4]))) as windows)),
  d -> struct(
    cast(d.n as bigint) as n_words,
    cast(char_length(translate(d.t, ' \t\n\u000B\u000C\r', '')) as bigint) as word_chars,
    cast(char_length(d.t) - char_length(translate(d.t, '#*$%&|<>', '')) as bigint) as n_symbols,
    cast(size(d.lines) - size(array_distinct(d.lines)) as bigint) as n_dup_lines,
    if(size(array_distinct(d.windows)) = size(d.windows), 0L,
      transform(array(sort_array(transform(d.windows, (h, i) -> struct(h, i)))), s ->
        transform(array(sort_array(transform(
          filter(s, (x, i) -> x.h <=> get(s, i - 1).h or x.h <=> get(s, i + 1).h), x -> x.i))), p ->
          aggregate(transform(p, (q, i) -> least(5, coalesce(get(p, i + 1) - q, 5))), 0L, (a, b) -> a + b)
        )[0])[0]) as n_repeat_words,
    cast(size(d.lines) as bigint) as n_lines,
    char_length(d.t) - char_length(translate(d.t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) as n_capitals,
    char_length(d.t) - char_length(translate(d.t, '!', '')) as n_shouts,
    char_length(d.t) - char_length(translate(d.t, '.?!', '')) as n_stops))
"""


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures that the rules use, in the struct column ``__measures``.

    They come out of a generator, below which no later condition moves, so
    each text is measured once however often the measures are used.
    """
    return docs.select("*", F.explode(F.expr(_MEASURE)).alias("__measures"))


def _condition(text: str) -> Column:
    """A condition on the measures, which are fields of one column."""
    return F.expr(re.sub(r"\b(n_\w+|word_chars)\b", r"__measures.\1", text))


def _votes() -> dict[str, Column]:
    """-1, 0 or 1 for every rule."""
    return {name: _condition(f"case when n_words = 0 then 0 when {against} then -1 when {favour} then 1 else 0 end")
            for name, (against, favour) in RULES.items()}


def estimate(patterns: Iterable[tuple[tuple[int, ...], int]], expected: float = 0.85,
             rounds: int = 100) -> list[float]:
    """How much a vote of each rule counts: the log-odds that the rule is right.

    ``patterns`` are vote patterns with the number of documents that have them.
    Good and bad documents are equally likely before the votes.  ``expected``
    is the accuracy assumed of every rule; it weighs as much as the rule's own
    votes, so a rule that no other one confirms or contradicts keeps it.
    """
    patterns = [(p, n) for p, n in patterns if n and any(p)]
    cast = [sum(n for p, n in patterns if p[j]) for j in range(len(RULES))]
    weights = [math.log(expected / (1 - expected))] * len(RULES)
    for _ in range(rounds):
        right = [expected * n for n in cast]
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-sum(v * w for v, w in zip(votes, weights))))
            for j, v in enumerate(votes):
                right[j] += n * (good if v > 0 else 1 - good) if v else 0
        accuracy = [min(r / (2 * n), 0.999) if n else expected for r, n in zip(right, cast)]
        before, weights = weights, [math.log(a / (1 - a)) for a in accuracy]
        if max(abs(a - b) for a, b in zip(before, weights)) < 1e-6:
            break
    return weights


def posterior(weights: list[float]) -> Column:
    """Probability that a document is good, from its votes."""
    score = F.lit(0.0)
    for vote, weight in zip(_votes().values(), weights):
        score = score + vote * F.lit(weight)
    return 1 / (1 + F.exp(-score))


BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, posterior``, one row per row of
    ``docs``.  Documents of under ten words, and those of which more than a
    fifth lies in repeated five-word windows, fail outright; the votes decide
    on all others.  A null text counts as an empty one.  Repeated rows are
    judged alike.  Other columns of ``docs`` do not matter.
    """
    folder = new_run_folder(docs.sparkSession, "judge_quality")
    measured = write_table(_measures_of(docs, "doc_id"), f"{folder}/measures")
    failed, chance = _condition(BASE_FAILED), posterior(_estimate_from(measured))
    return measured.select("doc_id", *[f"__measures.{m}" for m in MEASURES], failed.alias("base_failed"),
                           (~failed & (chance >= 0.5)).alias("kept"), chance.alias("posterior"))


def _measures_of(docs: DataFrame, *columns: str) -> DataFrame:
    measured = with_measures(docs.select(*columns, "text"))
    return measured.drop("text")


def _estimate_from(measured: DataFrame) -> list[float]:
    votes = _votes()
    patterns = measured.select(*[v.alias(n) for n, v in votes.items()]).groupBy(*votes).count().collect()
    return estimate(sorted((tuple(r[n] for n in votes), r["count"]) for r in patterns))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    The documents are measured once for the estimate and once for the filter,
    which costs less than shuffling their texts to the verdicts.
    """
    chance = posterior(_estimate_from(_measures_of(docs)))
    return (with_measures(docs).where(~_condition(BASE_FAILED) & (chance >= 0.5))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

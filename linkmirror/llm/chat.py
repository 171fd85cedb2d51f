"""Chat records of many layouts as turns, and turns as training text.

Data sets keep conversations in different shapes: a prompt and its answer, an
instruction with an input, a list of messages, one message per row.  Each
record is told by its *fingerprint*, a hash of the paths of its fields at every
depth.  The fingerprint selects a declared :class:`Layout`, which says where
roles and texts stand; no code is written for a new shape.  Values play no
part in it, so a layout is recognised whatever a record says.

Turns are then written with a :class:`Template`.  Text that looks like one of
its control strings is escaped so that a tokenizer cannot take it for one, and
reading the text back gives the same turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists a role and the path of a text each; the role is a name or,
    after an ``@``, the path of one.  A path joins keys with dots and ends a
    key that holds a list with ``[]``; both paths of a turn must go through
    the same list.  ``names`` renames roles.  ``also`` lists other fields that
    such records have, ``optional`` those that they may have.
    """

    turns: tuple[tuple[str, str], ...]
    names: dict[str, str] = field(default_factory=dict)
    also: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> Iterator[str]:
        own = {path for role, text in self.turns for path in (role[1:] if role.startswith("@") else text, text)}
        for some in product((False, True), repeat=len(self.optional)):
            yield fingerprint_of(own | set(self.also) | {p for p, there in zip(self.optional, some) if there})


_SHARED = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

LAYOUTS = (
    Layout((("@role", "text"),)),
    Layout((("@role", "content"),)),
    Layout((("@from", "value"),), _SHARED),
    Layout((("user", "prompt"), ("assistant", "response")), optional=("id",)),
    Layout((("user", "prompt"), ("assistant", "completion")), optional=("id",)),
    Layout((("user", "prompt"),)),
    Layout((("assistant", "response"),)),
    Layout((("user", "instruction"), ("assistant", "output")), optional=("id",)),
    Layout((("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=("id",)),
    Layout((("@messages[].role", "messages[].content"),), optional=("id", "source")),
    Layout((("@conversations[].from", "conversations[].value"),), _SHARED, optional=("id", "source")),
)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of a parsed record's values; only empty objects and lists count as values themselves."""
    if isinstance(value, dict) and value:
        keys = {re.sub(r"([.\[\]\\])", r"\\\1", k): v for k, v in value.items()}
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in keys.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint_of(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def _values(record, path: str) -> list:
    """What a path leads to: one value, or one for each element of its lists."""
    values = [record]
    for key in re.findall(r"\[\]|[^.\[\]]+", path):
        values = [x for v in values for x in v] if key == "[]" else [v.get(key) for v in values]
    return values


def _text(value) -> str:
    if value is None:
        return ""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode("utf-8", "replace").decode()  # JSON can name half a character


def read_record(record: str | None, known: dict[str, Layout]) -> tuple[str, list[tuple[str, str]] | None]:
    """Fingerprint and turns of one JSON record; no turns if no layout is declared for it."""
    try:
        parsed = json.loads(record or "")
        mark = fingerprint_of(field_paths(parsed))
    except (ValueError, RecursionError):  # no JSON, or nested too deeply to be a chat record
        return "invalid", None
    layout = known.get(mark)
    if layout is None:
        return mark, None
    columns = []
    for role, text in layout.turns:
        texts = _values(parsed, text)
        roles = [_text(r) for r in _values(parsed, role[1:])] if role.startswith("@") else [role] * len(texts)
        columns.append([(layout.names.get(r, r), _text(t)) for r, t in zip(roles, texts)])
    return mark, [turn for together in zip(*columns) for turn in together]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row for each turn of JSON records: ``conv_id, turn, part, layout, role, text``.

    ``records`` has ``conv_id``, ``turn`` (the place of the record in its
    conversation) and ``record``; ``part`` numbers the turns of one record.
    Null roles and texts are empty ones, other values are written as JSON.

    Nothing is lost: a record without a declared layout, or one that is no
    JSON, gives one row with a null role and itself as the text.  Its ``layout``
    is the fingerprint to declare.  Repeated records are turns of their own.
    Other columns do not matter.  An empty table gives no rows.
    """
    known = {mark: layout for layout in layouts for mark in layout.fingerprints()}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, part, marks, roles, texts = [], [], [], [], []
            for i, record in enumerate(batch.column("record").to_pylist()):
                mark, turns = read_record(record, known)
                for n, (role, text) in enumerate([(None, record)] if turns is None else turns):
                    row.append(i), part.append(n), marks.append(mark), roles.append(role), texts.append(text)
            own = batch.select(["conv_id", "turn"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(part, pa.int32()), pa.array(marks, pa.string()),
                 pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                ["conv_id", "turn", "part", "layout", "role", "text"])

    return (records.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.col("record").cast("string").alias("record"))
            .mapInArrow(convert, "conv_id long, turn long, part int, layout string, role string, text string"))


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``open``, role, line break, text, ``close``.

    ``controls`` are other strings that a tokenizer may take for control ids.
    Where a text has one of them, ``escape`` goes behind its first character
    (and one more where some stand there already, so that it can be undone).
    The texts of the ``learned`` roles are what a model is trained to say.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    escape: str = "~"
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        strings = (self.open, self.close, *self.controls)
        for a, b in product(strings, repeat=2):
            if any(a[i:].startswith(b) or b.startswith(a[i:]) for i in range(1, len(a))):
                raise ValueError(f"control string {b!r} can begin inside {a!r}")
        if self.escape in "".join(strings):
            raise ValueError("the escape character is part of a control string")

    def _marked(self, undo: str) -> str:
        """Each first character of a control string with its escapes, before the rest of that string."""
        strings, mark = sorted({self.open, self.close, *self.controls}), re.escape(self.escape)
        return "|".join(f"({re.escape(first)}{mark}*){undo}(?={'|'.join(re.escape(s[1:]) for s in same)})"
                        for first, same in groupby(strings, key=lambda s: s[0]))

    @property
    def _firsts(self) -> str:
        """What :meth:`_marked` matched, without what is undone; groups that did not match are empty."""
        count = len({s[0] for s in (self.open, self.close, *self.controls)})
        return "".join(f"${n}" for n in range(1, count + 1))

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marked(""), self._firsts + re.escape(self.escape))

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marked(re.escape(self.escape)), self._firsts)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Training text of each turn: ``conv_id, turn, part, text, loss_start, loss_length``.

    A conversation is its rows by ``turn`` and ``part``, one after the other;
    they stay apart so that one of any length can be written.  The loss mask
    covers ``loss_length`` characters from ``loss_start`` (from 0) of a row.
    Null roles and texts are empty.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))  # keeps line breaks out of it
    said = template.escaped(F.coalesce("text", F.lit("")))
    learned = F.coalesce(F.col("role").isin(*template.learned), F.lit(False))
    return (turns.select("conv_id", "turn", "part", role.alias("head"), said.alias("said"), learned.alias("learned"))
            .select("conv_id", "turn", "part",
                    F.concat(F.lit(template.open), "head", F.lit("\n"), "said", F.lit(f"{template.close}\n")).alias("text"),
                    (F.char_length("head") + len(template.open) + 1).alias("loss_start"),
                    F.when(F.col("learned"), F.char_length("said")).otherwise(0).alias("loss_length")))


def read_turns(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """The turns in formatted text: ``conv_id, turn, part, role, text, learned, chars``.

    ``learned`` is the text under the loss mask, ``chars`` the length of the formatted text.
    """
    body = F.substring_index(F.substring_index("text", template.open, -1), template.close, 1)
    head = F.substring_index("body", "\n", 1)
    masked = F.substr("text", F.col("loss_start") + 1, F.col("loss_length"))
    return (formatted.withColumn("body", body)
            .select("conv_id", "turn", "part", F.url_decode(head).alias("role"),
                    template.unescaped(F.substr("body", F.char_length(head) + 2)).alias("said"),
                    template.unescaped(masked).alias("learned"), F.char_length("text").alias("chars"))
            .withColumnRenamed("said", "text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted turns, which are read once and not held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row(state):
        return {**state, "turns_sha256": state["turns_sha256"].hexdigest(), "loss_sha256": state["loss_sha256"].hexdigest()}

    types = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])))
    state = None
    for batch in batches:
        done = []
        for conversation, turns in groupby(batch.to_pylist(), key=lambda turn: turn["conv_id"]):
            if state is None or state["conv_id"] != conversation:
                done += [row(state)] if state else []
                state = dict(zip(names, [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]))
            for turn in turns:
                state["n_turns"] += 1
                state["turns_sha256"].update(f"{turn['role']}\n{turn['text']}\n".encode())
                state["loss_chars"] += len(turn["learned"])
                state["loss_sha256"].update(turn["learned"].encode())
                state["formatted_chars"] += turn["chars"]
        yield pa.RecordBatch.from_pylist(done, schema=types)
    if state:
        yield pa.RecordBatch.from_pylist([row(state)], schema=types)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns that :func:`read_turns` found, one row for each conversation.

    Turns that share their place are ordered by role and text.  Rows without a
    ``conv_id`` are one conversation.
    """
    order = ["conv_id", "turn", "part", "role", "text"]
    return (turns.repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))

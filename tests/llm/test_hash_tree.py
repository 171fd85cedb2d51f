"""The hash tree against a plain recursive one on small rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from linkmirror.llm import hash_tree

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, node string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def way_up(tree, place, node):
    """Siblings of a node, and the root that it leads to."""
    siblings = []
    for level in tree[:-1]:
        first = place - place % 3
        before, after = level[first:place], level[place + 1:first + 3]
        siblings += before + after
        node, place = h(*before, node, *after), place // 3
    return siblings, node


def expected(rows):
    by = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        by.setdefault(row[3], []).append(row)
    names = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf(r, r[1]) for r in by[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    for place, name in enumerate(names):
        for at, row in enumerate(by[name]):
            text = row[1] and row[1].replace("\n", "")
            own, node = way_up(trees[name], at, leaf(row, text))
            rest, root = way_up(top, place, node)
            yield (row[0], trees[name][0][at], trees[name][-1][0], top[-1][0], "".join(own + rest), root,
                   root == top[-1][0])


def prove(docs):
    return hash_tree.prove_documents(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))})


def check(spark, rows):
    got = [tuple(r) for r in prove(spark.createDataFrame(rows, DOCUMENT)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    return got


def test_proofs_match_a_plain_tree(spark):
    rows = [(i, f"text\n{i}" if i % 3 else f"téxt {i}", "en", "b" if i % 5 else "é", i, "x", 7) for i in range(40)]
    rows += [(40, None, None, None, None, "x", 7), (41, "", "en", "", 0, "x", 7), (None, "a", "en", "b", 1, "x", 7),
             (3, "text\n3", "en", "b", 3, "x", 7), (3, "text\n3", "en", "b", 3, "x", 7), (3, "other", "en", "b", 3, "x", 7),
             (50, "\n" * 100_000, "en", "b", 100_000, "x", 7)]
    got = check(spark, rows)
    assert {r[0] for r in got if not r[-1]} >= {1, 2, 50} and any(r[-1] for r in got)


def test_sources_larger_than_a_block(spark):
    nodes = [h(str(i)).encode() for i in range(29)]
    tops = [hash_tree.Subtree(nodes[i:i + 3], levels=1).top for i in range(0, 29, 3)]
    assert hash_tree.Subtree(tops).top == hash_tree.Subtree(nodes).top
    check(spark, [(i, f"{i}\n", "en", "a" if i % 50 else "b", i, "x", 7) for i in range(2 * hash_tree.BLOCK + 100)])


def test_one_document_and_none(spark):
    check(spark, [(1, "a\nb", "en", "a", 3, "x", 7)])
    assert prove(spark.createDataFrame([], DOCUMENT)).count() == 0

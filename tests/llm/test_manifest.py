"""The hash tree over documents against a plain Python version."""

from __future__ import annotations

import hashlib

import pytest

from slicewise.llm import manifest

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, tree string, node int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """The root, and each node's siblings from the lowest level up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            beside[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            at[i] = place // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[source] = own, *climb([leaf(r) for r in own])
    root, above = climb([trees[s][1] for s in sources])
    out = {}
    for source, top in zip(sources, above, strict=True):
        own, subroot, beside = trees[source]
        for row, siblings in zip(own, beside, strict=True):
            out[source, row[0]] = leaf(row), subroot, root, siblings + top
    return out


@pytest.fixture(scope="module")
def rows():
    ids = [*range(0, 6000, 2), -5, -(2**63), 2**63 - 1, 63, 65, 2**40, 2**40 + 1]
    rows = [(i, f"s{i % 5}" if i % 3 else "big", "en", i % 7, f"text {i}\nline", None, 1) for i in ids]
    rows += [(7, None, None, None, None, None, 1), (None, "big", "en", 1, "no id", None, 1), (9, "", "en", 0, "", "x", 1), (11, "é", "en", 1, "ü\n", None, 1)]
    return rows


def test_matches_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT)
    copy = docs.filter("doc_id IS NULL OR doc_id != 12").selectExpr(
        "doc_id", "source", "lang", "n_chars", "CASE WHEN doc_id % 4 = 0 THEN replace(text, '\n', '') ELSE text END AS text"
    )
    got = manifest.check_copy(docs, copy).collect()
    want = expected(rows)
    assert len(got) == len(want) == len(rows)
    for r in got:
        siblings = [tuple(s) for s in r.siblings]
        assert (r.leaf, r.subroot, r.root, siblings) == want[r.source, r.doc_id]
        changed = r.doc_id is not None and r.doc_id % 4 == 0
        assert r.verified == (not changed)
        assert (r.folded_root is None) == (r.doc_id == 12)


def test_rows_with_one_id_form_one_leaf(spark):
    rows = [(1, "s", "en", 1, "a", None, 1)] * 2 + [(1, "s", "en", 1, "b", None, 1), (2, "s", "en", 1, "c", None, 1)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    got = {r.doc_id: r for r in manifest.check_copy(docs, docs).collect()}
    assert got[1].leaf == h(*sorted(leaf(r) for r in rows[:3])) and got[1].verified
    assert got[1].root == h(got[1].leaf, got[2].leaf)
    assert not manifest.check_copy(docs, docs.distinct()).filter("doc_id = 1").first().verified


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", None, 1)], DOCUMENT)
    only = manifest.check_copy(docs, docs).first()
    assert only.leaf == only.subroot == only.root and only.siblings == []
    assert manifest.check_copy(docs.limit(0), docs).count() == 0

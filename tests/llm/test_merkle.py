"""The Merkle manifest against trees built in plain Python. All rows are made up for the tests."""

from hashlib import sha256

import pytest

from wattline.llm import merkle
from wattline.session import new_run_dir

SCHEMA = "doc_id long, lang string, text string, steps string, hash string"
COLUMNS = ["doc_id", "lang", "text"]


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def _tree(nodes):
    """Root of the nodes, and the siblings of each from the leaf upwards."""
    siblings, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for own, place in enumerate(at):
            siblings[own] += nodes[place ^ 1 : (place ^ 1) + 1]
            at[own] = place // 2
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def _expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted(((r[0] is not None, r[0] or 0, _leaf(r)) for r in rows if r[1] == lang))
        trees.append((leaves, *_tree([leaf for *_, leaf in leaves])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    return sorted(
        (str(key if known else None), leaf, subroot, root, "".join(own + over))
        for (leaves, subroot, siblings), over in zip(trees, above)
        for (known, key, leaf), own in zip(leaves, siblings)
    )


ROWS = [(k * 7919 % 1000 - 20, ("en", "de", "zh-漢", "")[min(k % 9, 3)] if k % 50 else None, f"text {k}" * (k % 4), None, "x") for k in range(90)]
ODD = [(5, "en", "twice", None, None), (5, "en", "twice", None, None), (5, "en", "other", None, None), (None, "en", None, None, None), (None, None, "", None, None), (1, "fr", "x" * 500_000, None, None)]


@pytest.mark.parametrize("rows, step", [(ROWS, 8), (ROWS, 2), (ROWS + ODD, 3), (ROWS[:1], 8), (ODD, 1)])
def test_manifest_equals_plain_trees(spark, monkeypatch, rows, step):
    monkeypatch.setattr(merkle, "STEP", step)
    docs, path = spark.createDataFrame(rows, SCHEMA), new_run_dir(spark, "test-manifest")
    merkle.write_manifest(docs, path, "lang", "doc_id", COLUMNS)
    found = merkle.verify(docs, path, "lang", "doc_id", COLUMNS).collect()
    assert sorted((str(r["key"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == _expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_changed_missing_and_new_rows(spark):
    docs, path = spark.createDataFrame(ROWS, SCHEMA), new_run_dir(spark, "test-manifest")
    merkle.write_manifest(docs, path, "lang", "doc_id", COLUMNS)
    changed, missing = ROWS[3][0], ROWS[4][0]
    now = [(k, lang, text + "!" if k == changed else text, s, h) for k, lang, text, s, h in ROWS if k != missing] + [(10**6, "en", "new", None, None)]
    found = {r["key"]: r for r in merkle.verify(spark.createDataFrame(now, SCHEMA), path, "lang", "doc_id", COLUMNS).collect()}
    assert {k for k, r in found.items() if not r["verified"]} == {changed, missing}
    assert found[missing]["folded_root"] is None and found[changed]["folded_root"] not in (None, found[changed]["root"])
    assert set(found) == {r[0] for r in ROWS}


def test_no_rows(spark):
    empty, path = spark.createDataFrame([], SCHEMA), new_run_dir(spark, "test-manifest")
    merkle.write_manifest(empty, path, "lang", "doc_id", COLUMNS)
    assert merkle.verify(empty, path, "lang", "doc_id", COLUMNS).count() == 0

"""Near duplicates, components and benchmark passages against brute force on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import decontamination, near_duplicates, text
from wattline.llm.components import connected_components


def _grams(value, n=5):
    words = "".join(c if c.isalnum() else " " for c in (value or "").lower()).split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(60, 160))]
        for _ in range(rng.choice([1, 2, 6])):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append(" ".join(edited))
    rows += [rows[0]] * 5 + ["Short text", "short, TEXT!", "other text", "", None, "?!", "été à"]
    return list(enumerate(rows))


def test_links_and_classes_match_all_pairs(spark, texts):
    sets = {k: _grams(t) for k, t in texts}
    linked = {k: {j for j, b in sets.items() if j != k and a and b and len(a & b) / len(a | b) >= 0.8} for k, a in sets.items()}
    classes = {k: k for k in sets}
    for _ in sets:
        classes = {k: min([classes[k], *(classes[j] for j in linked[k])]) for k in sets}
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in texts], "doc_id long, text string, links int, id string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: r["links"] for k, r in found.items()} == {k: len(v) for k, v in linked.items()}
    assert {k: r["class_id"] for k, r in found.items()} == classes
    kept = near_duplicates.one_per_class(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(classes.values())


def test_large_groups_are_verified_in_blocks(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == whole


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.99, 200)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= 200


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (5, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_words_and_ngrams_of_arrow_slices():
    column = pa.array(["skipped", "A b, c", None, "", "a-B c", "éa"]).slice(1)
    hashes, bounds = text.words(column)
    assert bounds.tolist() == [0, 3, 3, 3, 6, 7]
    assert hashes[:3].tolist() == hashes[3:6].tolist()
    grams, edges = text.ngrams(hashes, bounds, 2)
    assert edges.tolist() == [0, 2, 2, 2, 4, 5] and len(set(grams.tolist())) == 3


def test_passages_of_items_are_found_with_edits(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, 60)))) for k in range(80)]
    rows, planted = [], set()
    for k in range(160):
        around = [rng.choice(vocabulary) for _ in range(60)]
        item, words = k % 80, items[k % 80][1].split()
        if k >= 80 and len(words) > 15:
            words[rng.randrange(len(words))] = "changed"
            words.pop(rng.randrange(len(words)))
        rows.append((k, " ".join([*around[:30], *words, *around[30:]]).upper()))
        planted.add((k, item))
    clean = [(1000 + k, " ".join(rng.choice(vocabulary) for _ in range(90))) for k in range(100)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + clean], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (900, None), (901, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found <= planted and len(found) >= 0.97 * len(planted)
    assert {p for p in planted if p[0] < 80} <= found
    assert decontamination.without_passages(docs, benchmark).where("doc_id >= 1000").count() == len(clean)
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.05, 0.1, 0.15, 0.25])
def test_passages_with_misspelt_words_are_found(spark, share):
    # Made up for the test: items copied with letters deliberately replaced, lost and inserted.
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(600)]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(12, 24)))) for k in range(150)]
    rows = []
    for k, value in items:
        letters = list(value)
        for at in rng.sample(range(len(letters)), int(share * len(letters))):
            letters[at] = rng.choice(["", "q", letters[at] + "q"])
        around = [" ".join(rng.choice(vocabulary) for _ in range(40)) for _ in range(2)]
        rows.append((k, f"{around[0]} {''.join(letters)} {around[1]}"))
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sum(r["doc_id"] == r["item_id"] for r in found.collect()) >= (0.9 if share == 0.25 else 0.98) * len(items)


def _closest_part(item, value):
    """Smallest edit distance between the item and any part of the text, cell by cell."""
    above = [0] * (len(value) + 1)
    for row, wanted in enumerate(item, 1):
        here = [row]
        for column, letter in enumerate(value, 1):
            here.append(min(above[column] + 1, here[-1] + 1, above[column - 1] + (letter != wanted)))
        above = here
    return min(above)


def test_passages_equal_a_search_by_plain_edit_distance(spark):
    # Made up for the test: items with deliberately corrupted letters between random words, and a question without spaces.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(200)]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(10, 16)))) for k in range(6)] + [(6, "水的化学式是什么以及它在多少度时会结冰")]
    docs = []
    for k in range(28):
        letters = list(items[k % 7][1])
        for at in rng.sample(range(len(letters)), len(letters) * (k // 7) // 10):
            letters[at] = rng.choice(["", "x", letters[at] * 2])
        words = [rng.choice(vocabulary) for _ in range(30)]
        docs.append((k, " ".join([*words[:15], "".join(letters), *words[15:]])))
    docs += [(100 + k, " ".join(rng.choice(vocabulary) for _ in range(50))) for k in range(5)]
    near = {(d, i): _closest_part(item, " ".join(value.split())) for d, value in docs for i, item in items}
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id): r.distance for r in found} == {pair: d for pair, d in near.items() if d <= len(items[pair[1]][1]) / 4}


def test_walks_put_out_of_step_by_an_edit_meet_again():
    value = "".join(random.Random(1).choice("abcdefghij ") for _ in range(400))
    own, changed = (decontamination.characters([v])[0] for v in (value, value[:200] + "zz" + value[200:]))
    keys = [decontamination.sample_keys(letters, 4)[0][:-12] for letters in (own, changed)]
    assert np.isin(keys[0], keys[1]).mean() > 0.95


def test_distance_to_the_closest_part():
    def characters(value):
        return np.array([ord(c) for c in value], np.uint32)

    pairs = [("abcd", "xxabcdxx", 0), ("abcd", "xxabdxx", 1), ("abcd", "", 4), ("kitten", "a sitting b", 2), ("abcdefgh" * 20, "x" + "abcdefgh" * 9 + "abcdfgh" + "abcdefgh" * 10, 1)]
    found = decontamination.passage_distances([characters(a) for a, _, _ in pairs], [characters(b) for _, b, _ in pairs])
    assert found.tolist() == [d for _, _, d in pairs]


def test_many_benchmark_items_take_bounded_memory():
    # Made-up items; the first 30 words occur in the text, and each item is listed 40 times.
    rng = np.random.default_rng(5)
    words = ["".join(chr(97 + c) for c in rng.integers(26, size=7)) for _ in range(20_000)]
    texts = [" ".join(words[k : k + 30]) for k in range(0, len(words), 30)]
    index = decontamination.ItemIndex(list(range(40 * len(texts))), texts * 40, 0.25, 0.95)
    once = decontamination.ItemIndex(list(range(len(texts))), texts, 0.25, 0.95)
    assert sum(len(s.keys) for s in index.samples) == sum(len(s.keys) for s in once.samples)
    assert index.slice_bytes * sum(len(s.keys) for s in index.samples) <= 1 << 37
    letters, _ = decontamination.characters([texts[0]])
    assert [index.ids[item] for item, _ in index.candidates(letters)] == [[k * len(texts) for k in range(40)]]

"""Every corpus operator and pipeline stage on odd rows: nulls, repeats, long texts, empty tables and clashing columns.

All texts are made up for the tests.
"""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from wattline.llm import byte_pairs, decontamination, language, licences, near_duplicates, quality, queries, toxicity, url_filters, web_archives, word_pieces
from wattline.session import new_run_dir

PLAIN = "the river runs past the old mill and the children walk home along the quiet road before the evening rain"
LONG = " ".join(f"word{k % 977}" for k in range(60_000))
#: Repeated rows, a null id, null and empty texts, one without words, a very long one.
ROWS = [(1, PLAIN), (1, PLAIN), (2, PLAIN + " again"), (None, PLAIN), (None, None), (3, None), (4, ""), (5, "?! --"), (6, LONG), (7, "x" * 300_000)]
#: Columns that bear the names of the operators' own.
CLASHING = ["id", "links", "block", "label", "score", "n_words", "counts", "value", "digest", "item_id", "host", "kept", "token_ids", "c0", "r0", "lang"]


@pytest.fixture(scope="module")
def docs(spark):
    own = spark.createDataFrame(ROWS, "doc_id long, text string")
    return own.select("*", *[F.lit(None if k % 2 else "x").cast("string").alias(name) for k, name in enumerate(CLASHING)])


def _archived(docs):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    folder = web_archives.write_archives(known, new_run_dir(docs.sparkSession, "odd"), id_col="doc_id", url_col="label", payload_col="text")
    return web_archives.read_archives(docs.sparkSession, folder)


def _languages(docs):
    return language.identify_languages(docs, language.train([PLAIN, "zut alors"] * 3, ["en", "fr"] * 3, epochs=1))


def _toxicity(docs):
    return toxicity.score_toxicity(docs, toxicity.train([PLAIN, "zut alors"] * 3, [0, 1] * 3, epochs=1))


def _urls(docs):
    return url_filters.judge_urls(docs, url_filters.fit_url_model(docs, {"river": 3}, url_col="text"), {"org/": "allow"}, url_col="text")


def _quality(docs):
    return quality.judge(docs, docs.select("doc_id"))


def _encoded(docs):
    return byte_pairs.encode_texts(docs, queries.byte_pair_vocabulary())


ONE_ROW_EACH = {
    "languages": _languages,
    "toxicity": _toxicity,
    "licences": licences.scan_licences,
    "quality": _quality,
    "urls": _urls,
    "byte pairs": _encoded,
    "near duplicates": near_duplicates.near_duplicates,
    "word pieces": lambda docs: word_pieces.count_tokens(docs, [b" ", b"x", b" the"]),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_has_its_result(spark, docs, name):
    found = ONE_ROW_EACH[name](docs)
    assert sorted(str(r["doc_id"]) for r in found.select("doc_id").collect()) == sorted(str(k) for k, _ in ROWS)
    assert ONE_ROW_EACH[name](docs.limit(0)).count() == 0


def test_archives_hold_every_page(docs):
    assert {r["id"]: r["payload_bytes"] for r in _archived(docs).collect()} == {k: len(t or "") for k, t in ROWS if k is not None}
    assert _archived(docs.limit(0)).count() == 0


def test_repeated_rows_count_as_copies(docs):
    found = {(r["doc_id"], r["class_id"], r["links"], r["copies"]) for r in near_duplicates.near_duplicates(docs).where("doc_id < 3").collect()}
    # Four rows are alike: the repeated one, its copy without an id, and one with another word.
    assert found == {(1, 1, 3, 2), (2, 1, 3, 0)}


def test_passages_in_repeated_rows(spark, docs):
    items = spark.createDataFrame([(1, PLAIN), (1, PLAIN), (None, PLAIN), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.find_passages(docs, items).groupBy("doc_id", "item_id").count().collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d in (1, 2, None) for i in (1, None)}


@pytest.fixture(scope="module")
def folder(spark):
    """Documents with labels and benchmark items, written as the pipeline reads them."""
    path = new_run_dir(spark, "odd-corpus")
    taught = [(100 + k, f"{PLAIN} {'grobnak ' * 3 if k % 2 else ''}number{k} story{k} place{k} name{k} town{k} year{k}", "en") for k in range(60)]
    rows = [(*r, None) for r in ROWS] + taught
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    labels = [(k, int("grobnak" in t)) for k, t, _ in taught] + [(1, None), (3, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, None), (2, "an item that no document holds at all")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_short_items_are_found_as_they_are(spark):
    texts = ["We saw: Blue, moon! again", "blue moons", "Bluemoon", "问题是水的化学式是什么吗", "blue", "moon", "水的公式", None]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a blue moon")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue moon"), (2, "水的化学式是什么"), (3, "水的"), (4, ""), (5, "Blue-Moon")], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"], r["distance"]) for r in found} == {
        (0, 1, 2, 0), (0, 5, 2, 0), (3, 2, 0, 0), (3, 3, 0, 0), (6, 3, 0, 0), (None, 1, 1, 0), (None, 5, 1, 0),
    }
    kept = decontamination.without_passages(docs, items).collect()
    assert {r["text"] for r in kept} == {"blue moons", "Bluemoon", "blue", "moon", None}


def test_texts_without_letters_have_no_language():
    model = language.train([PLAIN, "zut alors"] * 3, ["en", "fr"] * 3, epochs=1)
    names, scores = model.predict(pa.array(["，。！？", "١٢٣", "😀😀", "— –", None, "", "été"]))
    assert names[:-1] == ["und"] * 6 and names[-1] != "und" and not scores[:-1].any()


@pytest.mark.parametrize("label", [0, 1])
def test_one_label_gives_every_text_a_score(label):
    scores, predicted = toxicity.train([PLAIN], [label]).predict(pa.array([None, "", "?!", PLAIN]))
    assert ((scores >= 0) & (scores <= 1)).all() and set(predicted) == {label}

"""Classifiers are judged on texts they have not seen; all words are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattline.llm import language, toxicity

SYLLABLES = {"north": ["ska", "vik", "jor", "ost"], "south": ["lla", "rio", "enz", "ado"], "east": ["czy", "prz", "iew", "ow"]}
INSULTS = ["grobnak", "flurkish"]


def _words(rng, name, count):
    return [rng.choice(SYLLABLES[name]) + rng.choice(SYLLABLES[name]) for _ in range(count)]


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [(k, " ".join(_words(rng, name, rng.randint(5, 80))), name) for k in range(100) for name in SYLLABLES]


@pytest.fixture(scope="module")
def toxic_rows():
    rng = random.Random(2)
    rows = []
    for k in range(600):
        words = _words(rng, rng.choice([*SYLLABLES]), rng.randint(10, 60))
        if k % 3 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    return rows


def test_languages_of_unseen_texts(spark, labelled):
    docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 70"))
    found = language.identify_languages(docs.where("doc_id >= 70"), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 or score > 1").isEmpty()


def test_texts_without_letters_and_clashing_columns(spark, labelled):
    model = language.train([r[1] for r in labelled], [r[2] for r in labelled], epochs=2)
    odd = spark.createDataFrame(
        [(1, None, "x", 0.5), (2, "", "x", 0.5), (3, "12 -- 34!", "x", 0.5), (4, "skavik " * 30_000, "x", 0.5)],
        "doc_id long, text string, lang_pred string, text2 double",
    ).withColumnRenamed("text2", "score")
    rows = {r["doc_id"]: r for r in language.identify_languages(odd, model).collect()}
    assert [rows[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["und", "und", "und", "north"]
    assert rows[1]["score"] == 0
    assert language.identify_languages(odd.limit(0), model).count() == 0


def test_without_labels_everything_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "skavik", None)], "doc_id long, text string, lang string")
    assert language.identify_languages(docs, language.fit_language_model(docs)).first()["lang_pred"] == "und"


def test_toxicity_of_unseen_texts_and_misspellings(spark, toxic_rows):
    docs = spark.createDataFrame(toxic_rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id < 450")
    model = toxicity.fit_toxicity_model(docs.drop("toxic"), labels)
    found = toxicity.score_toxicity(docs.where("doc_id >= 450"), model)
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "!!"), (4, "vikjor skaost grobnakk vikska grobnaks jorvik"), (5, "vikjor skaost vikska jorvik")],
        "doc_id long, text string",
    )
    assert [r["predicted"] for r in toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()] == [0, 0, 0, 1, 0]


def test_toxicity_late_in_a_text_without_spaces():
    # Made up for the test: words joined by no-break spaces, an invented insult far behind the first.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghilmnop") for _ in range(6)) for _ in range(200)]
    texts = ["\u00a0".join(rng.choices(vocabulary, k=20) + (["grobnak"] * 6 if k % 2 else rng.choices(vocabulary, k=6))) for k in range(400)]
    model = toxicity.train(texts[:300], [k % 2 for k in range(300)])
    _, predicted = model.predict(pa.array(texts[300:]))
    assert sum(p == k % 2 for k, p in enumerate(predicted.tolist())) >= 95
    word = "言葉" * 50
    assert b"".join(toxicity.split_words(word.encode())).decode() == "".join(p.decode() for p in toxicity.split_words(word.encode())) == word


def test_a_single_label_gives_its_score_to_all(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs.drop("toxic"), docs)
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()] == [0, 0]

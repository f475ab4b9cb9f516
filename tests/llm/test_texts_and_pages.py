"""Exact operators against direct computations; all texts and urls are made up for the tests."""

import base64
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import byte_pairs, licences, quality, url_filters, web_archives, word_pieces
from wattline.session import new_run_dir

SIGNS = ["a", "B", "é", " ", "  ", "\n", "\t", "\x1f", "\x85", "\xa0", "'s", "'ll", "9", "²", "😀", "中", "<|endoftext|>", "_", "the", "\r\n"]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _strings(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 25))) for _ in range(count)]


def test_token_ids_equal_the_tokenizer_library(spark, vocabulary_path):
    texts = [*_strings(1500, 1), "ab" * 20_000]
    reference = Tokenizer.from_file(vocabulary_path)
    vocabulary = byte_pairs.Vocabulary.from_file(vocabulary_path)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["token_ids"] for r in byte_pairs.encode_texts(docs, vocabulary).collect()}
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert [found[k] for k in range(len(texts))] == expected and found[-1] == []
    digests = {r["doc_id"]: r for r in byte_pairs.round_trips(docs, vocabulary).collect()}
    assert all(digests[k]["decoded_sha256"] == hashlib.sha256(t.encode()).hexdigest() for k, t in enumerate(texts))


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(3)

    def greedy(word, pieces):
        count = start = 0
        while start < len(word):
            stop = next((e for e in range(len(word), start, -1) if word[start:e] in pieces), None)
            if stop is None:
                return 1
            start, count = stop, count + 1
        return count

    def draw(most):
        return bytes(rng.choice(b"abc") for _ in range(rng.randint(1, most)))

    for _ in range(150):
        pieces = {draw(4) for _ in range(rng.randint(1, 8))}
        counter = word_pieces.PieceCounter(sorted(pieces))
        for word in [draw(14) for _ in range(20)]:
            assert counter.count(word) == greedy(word, pieces)


def test_piece_counts_of_rows(spark):
    docs = spark.createDataFrame([(1, "ab  a\nb"), (2, None), (3, "")], "doc_id long, text string")
    found = word_pieces.count_tokens(docs, [b" ", b" a", b"a", b"b"]).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_tokens"]) for r in found] == [(3, 5), (0, 0), (0, 0)]


def test_licence_phrases_equal_a_plain_search():
    rng = random.Random(5)
    words = "gnu general public license apache cc by mit other".split()
    texts = [rng.choice([" ", ", "]).join(rng.choice(words) for _ in range(25)).title() for _ in range(400)]
    automaton = licences.TemplateAutomaton(licences.PHRASES, licences.NOTICES)
    counts, places, _ = automaton.scan(pa.array([*texts, None, ""]))
    assert counts[-2:] == [0, 0] and places[-2:] == [[], []]
    for value, found in zip(texts, places):
        own = re.findall(r"[a-z]+", value.lower())
        expected = [
            (label, k) for phrase, label in licences.PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()
        ]
        assert sorted((p["label"], p["start"]) for p in found) == sorted(expected)


def test_licence_notices_survive_changes(spark):
    changed = "x Permission is hereby granted, at no charge, to any person obtaining a copy of this program and associated documentation y"
    docs = spark.createDataFrame([(1, changed), (2, "permission is hereby asked")], "doc_id long, text string")
    found = {r["doc_id"]: r["notices"] for r in licences.scan_licences(docs).collect()}
    assert [(n["label"], n["start"]) for n in found[1]] == [("mit-notice", 1)] and found[2] == []


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_archives_return_every_payload(spark, least_bytes):
    payloads = ["<p>é</p>", "<p>é</p>", None, "", "tiny", "tiny", "a\r\n\r\nWARC/1.1\r\nb\r\n\r\n", "end\r\n", "x" * 200_000]
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\nX: 1", p) for k, p in enumerate(payloads)], "page_id long, url string, html string")
    folder = web_archives.write_archives(pages, new_run_dir(spark, "test"), least_bytes=least_bytes)
    found = {r["id"]: r for r in web_archives.read_archives(spark, folder).collect()}
    assert len(found) == len(payloads)
    for k, payload in enumerate(payloads):
        data, row = (payload or "").encode(), found[k]
        last = max(j for j, p in enumerate(payloads) if (p or "").encode() == data) if len(data) >= least_bytes else k
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if last == k else ("revisit", last))
        assert last != k or bytes(row["payload"]) == data


def test_quality_measures_equal_direct_counts(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "# ", "é\t", "\x0b"]) for _ in range(rng.randint(0, 70))) for _ in range(120)]
    docs = spark.createDataFrame([*enumerate([*texts, None])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in quality.measure(docs).collect()}
    for k, value in enumerate([*texts, ""]):
        words = re.findall(r"[^\x20\x09-\x0D]+", value)
        lines = [x for x in value.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        own = found[k]
        assert (own["n_words"], own["word_chars"], own["n_symbols"]) == (len(words), sum(map(len, words)), value.count("#"))
        assert (own["n_dup_lines"], own["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))


def test_cutoffs_are_safe_and_need_labels(spark):
    rows = [(k, 500, 2500, 400 if k % 4 == 0 else 5, 0, 10, 0) for k in range(4000)]
    measured = spark.createDataFrame(
        rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"
    )
    good = measured.where("doc_id % 4 <> 0 or doc_id % 2000 = 0").select("doc_id")
    chosen = {r["rule"]: r for r in quality.choose_cutoffs(measured, good).collect()}
    assert chosen["symbols_per_word"]["cutoff"] == 0.1 and chosen["symbols_per_word"]["rejected"] == 2
    assert quality.choose_cutoffs(measured, good.limit(50)).isEmpty()


def test_binomial_chance(spark):
    found = spark.range(1).select(quality._chance_of_at_most(F.lit(2).cast("long"), F.lit(10).cast("long"), 0.3)).first()[0]
    assert found == pytest.approx(0.7**10 + 10 * 0.3 * 0.7**9 + 45 * 0.09 * 0.7**8)


def test_urls_follow_rules_then_words(spark):
    hosts = ["greenhouse", "bookgarden", "casinogarden", "housebook"]
    urls = [f"http://www.{h}.net/a/{k}" for k in range(40) for h in hosts]
    known = url_filters.count_words(spark.createDataFrame([("green house book garden " * 20,)], "t string"), "t")
    model = url_filters.fit_url_model(spark.createDataFrame([(u,) for u in urls], "url string"), known)
    assert model.segmenter.split("greenhouse") == ["green", "house"] and model.segmenter.split("casinobook") == ["casino", "book"]
    rules = {"org/": "allow", "ads.org/x/": "block", "ads.org/x/y": "allow"}
    cases = {
        "HTTP://A.ADS.org/x/z?q": "block",
        "http://ads.org/x/y1": "allow",
        "http://badads.org/x/": "allow",
        "https://casinohouse.net/a#/b": "block",
        "https://greenbook.net/a": "allow",
        "no scheme": "allow",
    }
    found = url_filters.judge_urls(spark.createDataFrame([*((u, 1) for u in cases), (None, 1)], "url string, score int"), model, rules)
    rows = {r["url"]: r for r in found.collect()}
    assert {u: rows[u]["verdict"] for u in cases} == cases
    assert (rows["HTTP://A.ADS.org/x/z?q"]["host"], rows["https://casinohouse.net/a#/b"]["path"]) == ("a.ads.org", "/a")
    assert (rows[None]["host"], rows[None]["rule"]) == ("", None)


def test_rare_words_of_blocked_urls_are_learnt(spark):
    usual = spark.range(40_000).selectExpr("'http://river.org/a/b/c/d/e/f' AS url")
    rare = spark.createDataFrame([("http://casino.net/zork",)], "url string")
    model = url_filters.fit_url_model(usual.union(rare), {"river": 3})
    assert model.odds["path:zork"] > 0 > model.odds["path:a"]

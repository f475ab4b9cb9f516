"""Token files and their index against the tokenizer itself. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import sf_dir
from wattline.llm import queries, token_files
from wattline.session import new_run_dir

#: Keys out of order, repeated, negative and missing; texts empty, null, long, with the end id's own sign "#".
ROWS = [(7, "seven # and ## more"), (-3, "below zero"), (2, None), (5, ""), (None, "no key"), (9, "word " * 40_000), (4, "b twice"), (4, "a twice"), (11, "Größe 水 🙂")]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _written(spark, docs, tokenizer, end_id=2):
    folder = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(docs, f"{folder}/shards", tokenizer, end_id)
    token_files.write_index(spark, f"{folder}/shards", f"{folder}/index")
    return f"{folder}/shards", f"{folder}/index"


@pytest.mark.parametrize("shard_bytes, end_id", [(1 << 24, 2), (100_000, 50256)])
def test_documents_come_back_by_key(spark, tokenizer, monkeypatch, shard_bytes, end_id):
    monkeypatch.setattr(token_files, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(token_files, "BUCKET_KEYS", 3)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({"key": F.lit("own"), "shard": F.lit(0)})
    shards, index = _written(spark, docs, tokenizer, end_id)
    codec, start, expected, listed = Tokenizer.from_str(tokenizer), 0, {}, []
    for key, text in docs.orderBy("doc_id", F.xxhash64("text")).select("doc_id", "text").collect():
        ids = [*codec.encode(text or "", add_special_tokens=False).ids, end_id]
        listed.append((key, len(ids), start))
        if key is not None:
            expected.setdefault(key, (start, ids))
        start += len(ids)
    found = token_files.list_documents(spark, shards).orderBy("start").collect()
    assert [(r["key"], r["n_tokens"], r["start"]) for r in found] == listed
    keys = spark.createDataFrame([(k,) for k in [*expected, 4, None, 12345, 10**15]], "key long")
    read = token_files.read_documents(spark, shards, index, keys).collect()
    assert {r["key"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read} == expected
    assert len(read) == len(expected)


def test_no_documents(spark, tokenizer):
    empty = spark.createDataFrame([], "doc_id long, text string")
    shards, index = _written(spark, empty, tokenizer)
    assert token_files.list_documents(spark, shards).count() == 0
    assert token_files.read_documents(spark, shards, index, spark.createDataFrame([(1,)], "key long")).count() == 0


def test_words_encode_as_whole_texts(spark, tokenizer):
    codec, encoder = Tokenizer.from_str(tokenizer), token_files.Encoder(tokenizer)
    texts = ["", " ", "  ", " a", "a ", "a  b", "a   b ", "\n x", "x \n", "x\n  y", "it's  'll 's", "<|endoftext|> a<|endoftext|>b <|endoftext|>", "a\u00a0 b", "a\u3000 \u3000b", "\x85 x", "é\u0301 ü", "a\tb c\t d", "a\x1f b", "tail\x0b "]
    texts += [r["text"] for r in spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").collect()] + [None]
    assert encoder.by_word
    for part in (texts, texts[::-1], texts[:1]):
        found = encoder.encode(pa.array(part, pa.string()))
        assert [i.tolist() for i in found] == [codec.encode(t or "", add_special_tokens=False).ids for t in part]


def test_every_key_has_its_slot():
    keys = np.unique(np.random.default_rng(5).integers(-(2**62), 2**62, 5000))
    levels = token_files.perfect_hash(keys)
    assert sorted(token_files.slots(levels, keys)) == list(range(len(keys)))
    assert token_files.perfect_hash(keys[:0]) == []


def test_registered_query_matches_the_tokenizer(spark, tokenizer):
    data = sf_dir("sf0.001")
    codec, start, expected = Tokenizer.from_str(tokenizer), 0, []
    for row in spark.read.parquet(f"{data}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*codec.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = queries.token_file_entries(spark, data)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(tuple(r) for r in found.collect()) == expected

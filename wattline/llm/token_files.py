"""Token ids in flat binary files, found by document key through a minimal perfect hash index.

A shard holds the little-endian ids of documents in ascending order of key,
each document followed by the end id, so a trainer can map it into memory as it
is. Ids take two bytes if the vocabulary allows it, else four. Behind them
stands a footer with the keys and lengths of the documents:

    ids ... end | ids ... end | footer (Arrow stream) | its length, 12 digits | filling | end

The end id is the line separator of Spark's text writer, so shards are
committed task by task on any storage and each document is encoded once.

The index holds one row per bucket of keys. A bucket's minimal perfect hash
gives every key a slot of its own without storing keys: a key takes the first
level on which no other key of the bucket hits the same bit, and its slot is
the number of bits set before that one. The slot holds a fingerprint, which
tells strange keys apart, and the place of the document in the shards.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from wattline.llm import text
from wattline.llm.storage import stored

#: Text bytes per shard, on average.
SHARD_BYTES = 16 << 20
#: Keys per bucket of the index, on average.
BUCKET_KEYS = 1 << 14
#: Bits of a level per key that reaches it; more bits need fewer levels.
BITS_PER_KEY = 2
#: Digits of the footer's length, and bytes after them.
LENGTH_DIGITS, TAIL = 12, 4
PLACE = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8"), ("start", "<i8")])
PLACES = "key long, shard int, offset long, n_tokens long, start long"
#: Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: Ids read from a shard at once, or one document.
IDS_AT_ONCE = 1 << 19
#: How vocabularies spell a space.
SPACE = "\u0120"
#: White space around a space, which byte-level vocabularies may join to one token.
LONGER_SPACE = r"[\s\x0b\pZ\x{1c}-\x{1f}\x{85}] (?:[\s\x0b\pZ\x{1c}-\x{1f}\x{85}]|\z)"


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """Two bytes per id if every id fits, else four."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


class Encoder:
    """Encodes texts with a tokenizer, which sees each different word only once.

    This holds for byte-level vocabularies, in which a space between words
    always begins a token. Other tokenizers, and texts with longer white space,
    get whole texts.
    """

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = id_type(self.tokenizer)
        self.known: dict[str, bytes] = {}
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.opens_word = np.array([bool(token) and token[0] == SPACE for token in tokens])
        parts = json.loads(content)
        split = parts.get("pre_tokenizer") or {}
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]) for t in parts["added_tokens"])
        self.by_word = plain and not parts["normalizer"] and (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.type) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self._whole(texts.to_pylist())
        longer = pc.match_substring_regex(texts, LONGER_SPACE).to_numpy(zero_copy_only=False)
        found = self._words(pc.if_else(pa.array(longer), "", texts))
        whole = np.flatnonzero(longer)
        for place, ids in zip(whole, self._whole(texts.take(pa.array(whole)).to_pylist())):
            found[place] = ids
        return found

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of these words, each with a space before it."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        # White space at a word's edge would join the space of the next one.
        edged = [word for word in new if not word or word[0].isspace() or word[-1].isspace()]
        self.known.update(zip(edged, (ids.tobytes() for ids in self._whole([" " + word for word in edged]))))
        plain = [word for word in new if word not in self.known]
        # All others are encoded as one text and told apart by the tokens that start with a space.
        ids = self._whole(["".join([" " + word for word in plain])])[0]
        data, cuts = ids.tobytes(), (np.flatnonzero(self.opens_word[ids]) * self.type.itemsize).tolist()
        self.known.update(zip(plain, (data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)]))))

    def _words(self, texts: pa.Array) -> list[np.ndarray]:
        # Every word but the first of a text has its space before it.
        lists = pc.split_pattern(pc.binary_join_element_wise("", texts, " "), " ")
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        codes, names = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(names)
        ids = [*map(self.known.__getitem__, names)]
        # The joined text starts with a space, which splits off an empty word.
        first = self._whole(pc.list_element(pc.split_pattern(texts, " ", max_splits=1), 0).to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.type.itemsize
        starts = np.cumsum(sizes) - sizes
        codes = np.delete(codes, np.concatenate([bounds[:-1], bounds[:-1] + 1]))
        counts = sizes[codes]
        ends = np.cumsum(counts)
        all_ids = np.frombuffer(b"".join(ids), self.type)[np.repeat(starts[codes] - ends + counts, counts) + np.arange(counts.sum())]
        ends = np.concatenate([[0], ends])[bounds - 2 * np.arange(len(bounds))]
        return [np.concatenate([own, all_ids[a:b]]) for own, a, b in zip(first, ends[:-1], ends[1:])]


#: One encoder per Python worker, so that its words serve all tasks.
_encoder = lru_cache(maxsize=1)(Encoder)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The ids of each text, and the footer of all of them as the last row."""
    encoder, known = _encoder(tokenizer), []
    for batch in text.slices(batches, "text"):
        ids = encoder.encode(batch.column("text"))
        known.append(pa.record_batch({"key": batch.column("key"), "n_tokens": pa.array([len(i) + 1 for i in ids], pa.int64())}))
        yield pa.record_batch({"payload": pa.array([i.tobytes() for i in ids], pa.binary())})
    if known:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, known[0].schema.with_metadata({"type": encoder.type.str})) as writer:
            for part in known:
                writer.write_batch(part)
        footer = sink.getvalue().to_pybytes()
        tail = f"{len(footer):0{LENGTH_DIGITS}}".encode() + bytes(TAIL - encoder.type.itemsize)
        yield pa.record_batch({"payload": pa.array([footer + tail], pa.binary())})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to shards in the new folder `path`, by ascending key.

    `tokenizer` is the content of a tokenizer file. Keys are whole numbers.
    Documents without a key come first, those with equal keys in order of their
    texts' hashes. A null text counts as empty and has only the end id.
    """
    source = docs.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Equal rows may be many; the last column spreads them over shards too.
    order = ["key", "hash", "tie"]
    ranged = source.select("*", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("tie")).repartitionByRange(int(size // SHARD_BYTES) + 1, *order)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    payloads = ranged.sortWithinPartitions(*order).select("key", "text").mapInArrow(
        lambda batches: _encoded(batches, shared.value, end_id), "payload binary"
    )
    separator = end_id.to_bytes(id_type(Tokenizer.from_str(tokenizer)).itemsize, "little").decode("latin-1")
    payloads.select(F.col("payload").cast("string")).write.option("lineSep", separator).option("encoding", "ISO-8859-1").text(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """Number and content of every shard; numbers follow the order of keys."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    return files.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("shard"), "content")


def _footer(content: pa.Buffer) -> pa.Table:
    end = len(content) - TAIL - LENGTH_DIGITS
    length = int(content.slice(end, LENGTH_DIGITS).to_pybytes())
    return pa.ipc.open_stream(content.slice(end - length, length)).read_all()


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, end in zip(batch.column("shard").to_pylist(), batch.column("footer")):
            for part in _footer(end.as_buffer()).to_batches():
                yield pa.record_batch([pa.array([shard] * part.num_rows, pa.int32()), *part.columns], ["shard", "key", "n_tokens"])


def _ids(content: pa.Buffer, kind: np.dtype, offsets: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of ids in a shard, each as little-endian 32-bit integers."""
    ids = np.frombuffer(content, kind, (len(content) - TAIL) // kind.itemsize)
    return pa.array([ids[o : o + n].astype("<u4").tobytes() for o, n in zip(offsets.tolist(), counts.tolist())], pa.binary())


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A worker that encoded texts before has no more use for their words.
    _encoder.cache_clear()
    for batch in batches:
        for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
            footer = _footer(content.as_buffer())
            counts = footer.column("n_tokens").to_numpy()
            ends = np.cumsum(counts)
            kind = np.dtype(footer.schema.metadata[b"type"].decode())
            for part in np.split(np.arange(len(counts)), np.flatnonzero(np.diff(ends // IDS_AT_ONCE)) + 1):
                offsets = ends[part] - counts[part]
                ids = _ids(content.as_buffer(), kind, offsets, counts[part])
                yield pa.record_batch([pa.array([shard] * len(ids), pa.int32()), pa.array(offsets), ids], ["shard", "offset", "ids"])


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ids of every document in the shards below `path`: shard, offset in it, ids with the end id.

    To read many documents by key, reduce the ids first and then join them by
    place with what :func:`find_documents` returns; so no ids are shuffled.
    """
    return _shards(spark, path).mapInArrow(_scanned, "shard int, offset long, ids binary")


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards below `path`: key, shard, offset in it, n_tokens with the end id, and start.

    Offsets and lengths are numbers of ids; start is that of all documents before it.
    """
    tail = LENGTH_DIGITS + TAIL
    length = F.substring("content", -tail, LENGTH_DIGITS).cast("string").cast("int") + tail
    footer = F.col("content").substr(-length, length)
    numbered = _shards(spark, path).select("shard", footer.alias("footer")).mapInArrow(_places, "shard int, key long, n_tokens long")
    # The footer keeps the order of its shard, and so does the row number Spark gives within a task.
    rows = stored(numbered.withColumn("row", F.monotonically_increasing_id()), "documents")
    before = "sum(n_tokens) over (partition by shard order by row rows between unbounded preceding and 1 preceding)"
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # One row per shard.
    bases = totals.selectExpr("shard", "coalesce(sum(total) over (order by shard rows between unbounded preceding and 1 preceding), 0) as base")
    return (
        rows.select("key", "shard", F.coalesce(F.expr(before), F.lit(0)).alias("offset"), "n_tokens")
        .join(bases, "shard")
        .select("key", "shard", "offset", "n_tokens", (F.col("base") + F.col("offset")).alias("start"))
    )


def _hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return text.mix(keys.astype(np.int64).view(np.uint64) ^ text.mix(np.full(1, level, np.uint64)))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hashes(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bits by level that give each of these distinct keys a slot of its own, from 0 without gaps."""
    levels = []
    while len(keys):
        places = (_hashes(keys, len(levels)) % np.uint64(BITS_PER_KEY * len(keys))).astype(np.int64)
        hits = np.bincount(places, minlength=BITS_PER_KEY * len(keys))
        levels.append(hits == 1)
        keys = keys[hits[places] > 1]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of every key; -1 for some of those that the levels were not made for."""
    found, before = np.full(len(keys), -1), 0
    for number, bits in enumerate(levels):
        left = np.flatnonzero(found < 0)
        places = (_hashes(keys[left], number) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[places]
        found[left[hit]] = before + np.cumsum(bits)[places[hit]] - 1
        before += int(bits.sum())
    return found


def _bucket(table: pa.Table) -> pa.Table:
    """The index row of one bucket of documents with distinct keys."""
    keys = table.column("key").to_numpy()
    levels = perfect_hash(keys)
    places = np.zeros(len(keys), PLACE)
    at = slots(levels, keys)
    places["fingerprint"][at] = _fingerprints(keys)
    for name in PLACE.names[1:]:
        places[name][at] = table.column(name).to_numpy()
    return pa.table(
        {
            "bucket": table.column("bucket")[:1].cast(pa.int64()),
            "sizes": pa.array([[len(bits) for bits in levels]], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
            "places": pa.array([places.tobytes()], pa.binary()),
        }
    )


def write_index(spark: SparkSession, path: str, index: str) -> None:
    """Write the index of the shards below `path` to the new folder `index`.

    Of documents with equal keys it finds the first; documents without a key are
    only listed.
    """
    found = stored(list_documents(spark, path).where("key is not null"), "places")
    firsts = found.groupBy("key").agg(F.min(F.struct("start", "shard", "offset", "n_tokens")).alias("p")).select("key", "p.*")
    buckets = found.count() // BUCKET_KEYS + 1
    rows = firsts.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).groupBy("bucket")
    table = rows.applyInArrow(_bucket, "bucket long, sizes array<int>, bits binary, places binary")
    table.withColumn("buckets", F.lit(buckets)).write.parquet(index)


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys = np.array(row["keys"], np.int64)
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8))[: sum(row["sizes"])].astype(bool)
            places = np.frombuffer(row["places"], PLACE)
            at = slots(np.split(bits, np.cumsum(row["sizes"])[:-1]), keys)
            known = (at >= 0) & (places["fingerprint"][at] == _fingerprints(keys))
            hit = places[at[known]]
            yield pa.record_batch([pa.array(keys[known]), *[pa.array(hit[name]) for name in PLACE.names[1:]]], ["key", *PLACE.names[1:]])


def find_documents(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Places in the shards of the wanted keys (`keys` has one column); unknown keys give no row.

    A strange key passes for a known one with a chance of 1 in 2^32.
    """
    first = index.select("buckets").first()
    wanted = keys.toDF("key").select(F.col("key").cast("long")).where("key is not null").distinct()
    by_bucket = wanted.groupBy(F.pmod(F.xxhash64("key"), F.lit(first[0] if first else 1)).alias("bucket")).agg(F.collect_list("key").alias("keys"))
    return by_bucket.join(index, "bucket").select("keys", "sizes", "bits", "places").mapInArrow(_looked_up, PLACES)


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, wanted in zip(batch.column("content"), batch.column("wanted")):
            kind = np.dtype(_footer(content.as_buffer()).schema.metadata[b"type"].decode())
            key, start, offset, count = wanted.values.flatten()
            ids = _ids(content.as_buffer(), kind, offset.to_numpy(), count.to_numpy())
            yield pa.record_batch([key, start, count, ids], ["key", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, path: str, index: str, keys: DataFrame) -> DataFrame:
    """The ids of the documents with the wanted keys, end id included.

    Returns key, start, n_tokens and ids (little-endian 32-bit integers). Shards
    without a wanted document are dropped before their ids are looked at. For
    most keys of large files see :func:`scan_documents`.
    """
    places = stored(find_documents(spark.read.parquet(index), keys), "found")
    wanted = places.groupBy("shard").agg(F.collect_list(F.struct("key", "start", "offset", "n_tokens")).alias("wanted"))
    found = _shards(spark, path).join(wanted, "shard").select("content", "wanted")
    return found.mapInArrow(_wanted, "key long, start long, n_tokens long, ids binary")

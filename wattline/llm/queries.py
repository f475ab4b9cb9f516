"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds `documents`, `labels`,
`benchmark` and `pages` as `{name}.parquet`, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattline.llm import (
    byte_pairs,
    decontamination,
    language,
    licences,
    near_duplicates,
    quality,
    token_files,
    toxicity,
    url_filters,
    web_archives,
    word_pieces,
)
from wattline.session import new_run_dir

#: Verdicts by host and path that no classifier overrides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _part(modulus: int) -> Column:
    """A fixed part number of each document, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def byte_pair_vocabulary() -> byte_pairs.Vocabulary:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_pairs.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Trained on two thirds of the documents."""
    return language.fit_language_model(_table(spark, data_dir, "documents").where(_part(3) != 1))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; held_out marks those the model could not learn from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = language.identify_languages(docs, language_model(spark, data_dir))
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Trained on four fifths of the labelled documents."""
    return toxicity.fit_toxicity_model(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(_part(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; held_out marks those the model could not learn from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "score", "predicted")


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with the words at which phrases begin."""
    starts = F.transform("phrases", lambda p: p["start"])
    base = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"])))
    other = F.transform("notices", lambda n: n["label"])
    covers = F.transform("notices", lambda n: n["cover"])
    return licences.scan_licences(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, other)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(covers), F.lit(0.0))).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives that hold equal payloads once, and list the records read back."""
    folder = web_archives.write_archives(_table(spark, data_dir, "pages"), new_run_dir(spark, "archives"))
    return web_archives.read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the documents where a benchmark item occurs, edits allowed."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return quality.judge(_table(spark, data_dir, "documents"), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url; hosts are split with the words of the pages' titles."""
    pages = _table(spark, data_dir, "pages")
    words = url_filters.count_words(pages.select(F.regexp_extract("html", "(?is)<title>([^<]*)", 1).alias("title")), "title")
    urls = pages.select("page_id", "url")
    return url_filters.judge_urls(urls, url_filters.fit_url_model(urls, words), URL_RULES).drop("url")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pairs.round_trips(docs, byte_pair_vocabulary()).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    vocabulary = byte_pair_vocabulary()
    pieces = [token for number, token in enumerate(vocabulary.tokens) if number not in vocabulary.specials.values()]
    return word_pieces.count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), pieces).drop("text")


def token_file_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and read every document back by its id."""
    docs, folder = _table(spark, data_dir, "documents"), new_run_dir(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        token_files.write_token_files(docs, f"{folder}/shards", file.read(), end_id=2)
    token_files.write_index(spark, f"{folder}/shards", f"{folder}/index")
    places = token_files.find_documents(spark.read.parquet(f"{folder}/index"), docs.select("doc_id"))
    read = token_files.scan_documents(spark, f"{folder}/shards").select("shard", "offset", F.crc32("ids").alias("ids_crc32"))
    return places.join(read, ["shard", "offset"]).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")

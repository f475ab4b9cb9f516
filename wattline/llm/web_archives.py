"""WARC archives in which pages with equal payloads are stored once.

Payload digests are shuffled without the payloads. Of the records with one
digest, that with the largest id becomes the response and the others revisit
it. Archives are written and read by Spark's text source, so they can lie on
any storage, are committed task by task, and large ones are read in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattline.llm.storage import stored

_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: 40 bits, or eight signs, at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Ids of records whose payload another record holds, with that record's id.

    Takes id, digest and bytes; returns id and refers_to. Payloads shorter than
    least_bytes are not shared.
    """
    headers = stored(records.where(F.col("bytes") >= least_bytes).select("id", "digest"), "headers")
    originals = stored(
        headers.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to").drop("least"),
        "originals",
    )
    return headers.join(originals, "digest").where("id < refers_to").select("id", "refers_to")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    compression: str = "gzip",
) -> str:
    """Write one record per page below a new folder of `path` and return that folder.

    The payload is the column's UTF-8 text or its bytes; null counts as empty.
    Ids must be whole numbers, unique and not null. A null url is written as an
    empty target; white space and control characters in it are left out.
    """
    archive = uuid.uuid4().hex
    source = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).select("*", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("bytes"))
    revisits = resolve_revisits(source, least_bytes)
    first = F.col("refers_to").isNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("bytes"), F.lit(_END * 2)
    )
    record = F.concat(
        F.lit(f"{_opening(archive)}WARC-Type: "),
        F.when(first, "response").otherwise("revisit"),
        F.lit(f"{_END}WARC-Record-ID: <urn:archive:{archive}:"),
        F.col("id"),
        F.lit(f">{_END}WARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{_END}WARC-Target-URI: "),
        F.col("url"),
        F.lit(f"{_END}WARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(first, "").otherwise(
            F.concat(F.lit(f"{_END}WARC-Profile: {_REVISIT_PROFILE}{_END}WARC-Refers-To: <urn:archive:{archive}:"), F.col("refers_to"), F.lit(">"))
        ),
        F.lit(f"{_END}Content-Type: application/http;msgtype=response{_END}Content-Length: "),
        F.length(http) + F.when(first, F.col("bytes")).otherwise(0),
        F.lit(_END * 2),
        http,
        F.when(first, F.col("payload").cast("string")).otherwise(""),
    )
    folder = f"{path.rstrip('/')}/archive-{archive}"
    source.join(revisits, "id", "left").select(record.alias("value")).write.option("lineSep", _END * 2).option(
        "compression", compression
    ).text(folder)
    return folder


def _opening(archive: str) -> str:
    """First lines of each record. They name the archive, so no payload written before it can contain them."""
    return f"WARC/1.1{_END}WARC-Warcinfo-ID: <urn:archive:{archive}>{_END}"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of a folder that :func:`write_archives` returned.

    Gives id, url, record_type, payload_digest, payload_bytes, refers_to and
    payload. Size and digest of a response are taken from its payload; a
    revisit has no payload and keeps those of the response it refers to.
    """
    archive = folder.rstrip("/").rpartition("archive-")[2]
    lines = spark.read.option("lineSep", _opening(archive)).text(folder).where("value <> ''")
    blank = F.lit(_END * 2)
    head = F.substring_index("value", _END * 2, 1)
    http = F.substring_index("value", _END * 2, 2)

    def field(name: str) -> Column:
        return F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)", 1)

    parts = lines.select(head.alias("head"), http.alias("http"), F.col("value").cast("binary").alias("record"))
    own_bytes = field("Content-Length").cast("long") - (F.octet_length("http") - F.octet_length("head") - F.length(blank)) - F.length(blank)
    payload = F.expr("substring(record, octet_length(http) + 5, own_bytes)")
    response = field("WARC-Type") == "response"
    return (
        parts.select("*", own_bytes.cast("int").alias("own_bytes"))
        .select(
            F.regexp_extract("head", r"WARC-Record-ID: <[^>]*:(-?\d+)>", 1).cast("long").alias("id"),
            field("WARC-Target-URI").alias("url"),
            field("WARC-Type").alias("record_type"),
            field("WARC-Payload-Digest").alias("stated"),
            F.regexp_extract("http", r"\r\nContent-Length: (\d+)$", 1).cast("long").alias("full_bytes"),
            F.when(~response, F.regexp_extract("head", r"WARC-Refers-To: <[^>]*:(-?\d+)>", 1).cast("long")).alias("refers_to"),
            F.when(response, payload).alias("payload"),
        )
        .select(
            "id",
            "url",
            "record_type",
            F.coalesce(base32_sha1(F.col("payload")), F.regexp_replace("stated", "^sha1:", "")).alias("payload_digest"),
            F.coalesce(F.octet_length("payload").cast("long"), "full_bytes").alias("payload_bytes"),
            "refers_to",
            "payload",
        )
    )

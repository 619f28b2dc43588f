"""Web archives (WARC): distributed writing, and reading by verified record boundaries.

Equal payloads are stored once.  The page with the smallest id becomes a
``response`` record, the others become ``revisit`` records that refer to it.

Archives are read in splits.  Every place where the format's first line stands
is a candidate record, and its length names the offset of its successor.
Pointer jumping from the start of a file then keeps the records that the chain
reaches, so a payload that contains a record, or its first line, stays whole.

A NULL payload is empty.  Pages with a NULL id are written as responses with an
empty id and come back with a NULL id.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.session import materialize

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"  # ends a record, and the headers within it
SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("file string, offset long, type string, page_id long, url string, payload_bytes long, payload_digest string, "
          "refers_to long, verified boolean")


def base32(digest: Column) -> Column:
    """A SHA-1 digest in hexadecimal, written in base 32: five digits become four."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to new files in ``folder``.

    Payloads of fewer than ``revisit_from`` bytes are always written in full.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    sizes = rows.where(F.octet_length("html") >= revisit_from).select("page_id", "digest")
    first = sizes.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = sizes.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    again = materialize(again, "warc-revisits")  # often small enough to reach the pages without moving them
    rows = rows.join(again, ["page_id", "digest"], "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(GAP))
    block = F.concat(http, F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(""))
    revisit = F.col("refers_to").isNotNull()
    head = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", "")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("digest"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    rows = rows.withColumn("block", block)
    rows.select(F.concat(F.lit(MAGIC), head, F.lit(GAP), "block")).write.option("lineSep", GAP).text(folder)


def reached(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the sorted offsets a chain of successors from the first one reaches, by pointer jumping."""
    jump = np.searchsorted(offsets, successors)
    n = len(offsets)
    jump = np.append(np.where((jump < n) & (offsets[np.minimum(jump, n - 1)] == successors), jump, n), n)
    found = np.zeros(n + 1, bool)
    found[:1] = n > 0
    while True:
        ahead = jump[np.flatnonzero(found)]
        if found[ahead].all() and (jump == jump[jump]).all():
            return found[:n]
        found[ahead] = True
        jump = jump[jump]


def header(text: str, name: str) -> str:
    """The value of a header line, or an empty text."""
    for line in text.split("\r\n"):
        key, _, value = line.partition(":")
        if key.lower() == name:
            return value.strip()
    return ""


def page_number(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def records_of_file(parts: pd.DataFrame) -> pd.DataFrame:
    """The records of one file from its parts between first lines.

    A part has its headers, sizes and payload digest; only parts that aren't a
    whole record keep their text, to be joined again.
    """
    parts = parts.sort_values(["split", "row"]).reset_index(drop=True)
    sizes = parts["size"].to_numpy(np.int64)
    offsets = np.cumsum(sizes + len(MAGIC)) - sizes - 2 * len(MAGIC)
    parts = parts.assign(offset=offsets)[1:]  # what stands before the first record is empty
    heads = parts["head"].tolist()
    lengths = [header(h, "content-length") for h in heads]
    ends = [o + len(MAGIC) + len(h.encode()) + 2 * len(GAP) + int(n) if n.isdigit() else -1
            for o, h, n in zip(parts["offset"], heads, lengths)]
    keep = np.flatnonzero(reached(parts["offset"].to_numpy(), np.array(ends, np.int64)))
    out = []
    for i, after in zip(keep, [*keep[1:], len(parts)]):
        row, head = parts.iloc[i], heads[i]
        http, size, digest = row["http"], row["payload_bytes"], row["payload_digest"]
        complete = row["whole"] or parts["text"].iloc[i:after].notna().all()
        if not row["whole"] and complete:
            record = MAGIC.join(parts["text"].iloc[i:after]).encode()
            block = record[len(head.encode()) + len(GAP) :][: int(lengths[i])]
            start, _, payload = block.partition(GAP.encode())
            http, size = start.decode(), len(payload)
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        given, kind = header(head, "warc-payload-digest").removeprefix("sha1:"), header(head, "warc-type")
        if kind == "revisit":
            size, digest = int(header(http, "content-length") or 0), given
        out.append((row["file"], row["offset"], kind, page_number(header(head, "warc-record-id")),
                    header(head, "warc-target-uri"), size, digest, page_number(header(head, "warc-refers-to")),
                    digest == given if complete else None))
    names = [x.split()[0] for x in RECORD.split(", ")]
    return pd.DataFrame(out, columns=names).astype(
        {"page_id": "Int64", "refers_to": "Int64", "verified": "boolean"})


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder`` (see ``RECORD``); ``verified``: the payload has the digest stated."""
    found = materialize(_records(spark, [folder], False), "warc-records")
    again = [r["file"] for r in found.where("verified IS NULL").select("file").distinct().collect()]  # names of files
    if not again:
        return found
    return found.where(~F.col("file").isin(again)).unionByName(_records(spark, again, True))


def _records(spark: SparkSession, paths: list[str], with_text: bool) -> DataFrame:
    """Records of some files; without all text, a payload that holds whole records can't be verified (NULL)."""
    parts = spark.read.option("lineSep", MAGIC).text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"))
    parts = parts.withColumn("head", F.substring_index("value", GAP, 1))
    parts = parts.withColumn("block", F.expr(f"substring(value, length(head) + {len(GAP) + 1})"))
    parts = parts.withColumn("http", F.substring_index("block", GAP, 1))
    payload = F.expr(f"substring(block, length(http) + {len(GAP) + 1}, length(block) - length(http) - {2 * len(GAP)})")
    parts = parts.withColumn("payload", payload)
    length = F.regexp_extract("head", r"(?im)^content-length: *(\d{1,18})\r?$", 1)
    whole = F.octet_length("value") == F.octet_length("head") + 2 * len(GAP) + F.coalesce(
        F.expr("try_cast(length AS BIGINT)"), F.lit(-1))
    parts = parts.withColumn("length", length).withColumn("whole", whole)
    parts = parts.select(
        "file", "split", "row", F.octet_length("value").cast("long").alias("size"), "head", "whole",
        F.when(F.col("whole"), F.col("http")).alias("http"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"), F.when(~F.col("whole") | F.lit(with_text), F.col("value")).alias("text"))
    return parts.groupBy("file").applyInPandas(records_of_file, RECORD)

"""The operators applied to the tables of a folder, one function of (spark, root) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import (
    byte_bpe,
    chat,
    contamination,
    html_text,
    line_rules,
    ppm,
    quality_pu,
    ranked_search,
    simhash,
    token_files,
    toxic_spans,
    warc,
    whitening,
)
from sitelens.llm.samples import fold
from sitelens.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = table(spark, root, "documents")
    model = line_rules.model_from_labels(docs, table(spark, root, "labels"))
    return docs.select("doc_id", line_rules.score_lines(F.col("text"), model).alias("v")).select("doc_id", "v.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds."""
    docs = table(spark, root, "documents")
    tagger = toxic_spans.tagger_from_labels(docs, table(spark, root, "labels"), fold(F.col("doc_id"), 5) != 0)
    scored = docs.select("doc_id", toxic_spans.score_toxicity(F.col("text"), tagger).alias("v"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "v.score",
                         (F.col("v.score") >= 0.5).cast("int").alias("predicted"), "v.toxic_words", "v.spans")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document: 4-word shingles, links of at most 4 bits."""
    found = simhash.near_duplicates(table(spark, root, "documents"), width=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words, benchmark words and verdict for every document: contaminated from a twentieth of its words."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = contamination.mark_contamination(docs, table(spark, root, "benchmark"), "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), contaminated("found").alias("contaminated"))


def contaminated(found: str) -> Column:
    """True if at least a twentieth of a text's words stand in benchmark phrases."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def byte_bpe_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return bpe_ids(table(spark, root, "documents")).drop("ids")


def bpe_ids(docs: DataFrame) -> DataFrame:
    """Every document's byte-level BPE ids (binary, four bytes each, little-endian) after their count and digests."""
    both = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to packed files; start, length and checksum of each as read back."""
    blocks = token_files.write_tokens(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(blocks).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, learned from nine of ten folds."""
    held_out = fold(F.col("doc_id"), 10) == 0
    found = ppm.score(table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from three of four folds."""
    docs = table(spark, root, "documents")
    net = quality_pu.network_from_labels(docs, table(spark, root, "labels"), fold(F.col("doc_id"), 4) != 2)
    scored = docs.select("doc_id", quality_pu.score_quality(F.col("text"), net).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and return the records read back."""
    folder = scratch_path(spark, "warc")
    warc.write_archives(table(spark, root, "pages"), folder)
    found = warc.read_records(spark, folder)
    return found.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to",
                        "verified")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = table(spark, root, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations as chat text with loss flags; counts and digests of each as read back from it."""
    found = chat.read_back(chat.format_turns(conversations))
    return found.withColumnRenamed("conv", "conv_id").withColumn(
        "conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def benchmark_best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=50)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its first 32 whitened components, a row each; entries count in steps of 1/64 from -15,625."""
    finite = F.forall("embedding", lambda c: F.abs(c) < float("inf"))
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = table(spark, root, "embeddings").select("vec_id", F.when(finite, whole).alias("x"))
    found = whitening.whiten(rows, components=32).select("*", F.posexplode("explained").alias("place", "share"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
                        F.get("whitened", F.col("place")).alias("whitened"), F.col("share").alias("explained"), "identity_error")

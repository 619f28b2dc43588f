"""Cleaning and tokenizing a corpus, stage by stage.

Each stage is a function of (spark, docs, sf_dir) over all documents that the
one before kept.  ``run`` writes every stage's result as Parquet to the shared
checkpoint folder and reads it back, so a lost executor costs one stage's work
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import contamination, line_rules, queries, simhash, toxic_spans
from sitelens.llm.samples import keep_texts, unused_name
from sitelens.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or are mostly boilerplate."""
    model = line_rules.model_from_labels(queries.table(spark, sf_dir, "documents"), queries.table(spark, sf_dir, "labels"))
    return keep_texts(docs, lambda texts: line_rules.kept(texts, model))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the span tagger scores as toxic."""
    tagger = toxic_spans.tagger_from_labels(queries.table(spark, sf_dir, "documents"),
                                            queries.table(spark, sf_dir, "labels"), F.lit(True))
    return keep_texts(docs, lambda texts: [tagger.judge(x)[0] < 0.5 for x in texts])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: 4-word shingles, links of at most 4 bits."""
    return simhash.keep_one(docs, width=4, max_bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    name = unused_name(docs, "found")
    found = contamination.mark_contamination(docs, queries.table(spark, sf_dir, "benchmark"), name)
    return found.where(~queries.contaminated(name)).drop(name)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokenized corpus: byte-level BPE ids of each document, with digests of them and of the text decoded from them."""
    return queries.bpe_ids(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs

"""Bounded samples of labelled documents, folds by document id, and filters on texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; a NULL id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, where: Column, per_class: int) -> pd.DataFrame:
    """Texts and labels of at most ``per_class`` documents for each of the labels 0 and 1.

    ``where`` is a condition on ``labels``, such as a fold.  The rows come in
    the order of a hash of their id, so the sample doesn't depend on how the
    tables are partitioned.  Texts are whole.  Copies of texts already taken are
    left out; rows without a label or text too.
    """
    rows = labels.where(where).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = rows.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    found = texts.join(F.broadcast(picked), "_id").select("_id", "text", "label")  # 2 * per_class ids at most
    return (found.toPandas().dropna().sort_values(["_id", "label", "text"]).drop_duplicates("text")
            .reset_index(drop=True)[["text", "label"]])


def keep_texts(docs: DataFrame, wanted: Callable[[list[str | None]], list[bool]], at_once: int = 500) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts ``wanted`` marks as true."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                some = batch.slice(at, at_once)
                yield some.filter(pa.array(wanted(some.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name

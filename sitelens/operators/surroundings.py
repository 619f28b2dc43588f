"""Entities and the sites that matter to them, brought together in compact blocks.

1. Sites are put in an order along nested cubes and cut into groups of neighbours.  A group is
   known by its centre and by how far its sites are from it.  The number of groups depends on the
   cluster, not on the tables, so every task can have the list.
2. Entities are cut into blocks of equal size along the same cubes.
3. From the list follows which groups a block needs: those that reach into the radius of one
   of its entities, and those that may hold an entity's nearest site, however far.
4. A function gets each block with the sites of these groups.

A site is copied to the few blocks near it, and these don't become more as the tables grow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.geo import EARTH_RADIUS_KM, cell_index, pack_cell, sphere_xyz
from sitelens.operators.around import SITES_PER_LEAF, Leaves, groups_needed, sphere_points
from sitelens.session import compute_partitions, materialize

PARTS_PER_TASK, GROUPS_PER_PART = 2, 32
BLOCKS_PER_TASK = 4
SITES_PER_CALL = 2_000_000
START_KM, GROWTH = 1.0, 4.0
PART, GROUP, BLOCK, SLICE, ROW = "_part", "_group", "_block", "_slice", "_row"
LAT, LON = "latitude", "longitude"


def points_of(df: pd.DataFrame) -> np.ndarray:
    return sphere_points(df[LAT].to_numpy(), df[LON].to_numpy())


def level_edges(start_km: float, growth: float) -> list[float]:
    """Cube edges from ``start_km`` growing by ``growth`` until one cube spans the sphere."""
    if growth <= 1:
        raise ValueError("growth must exceed 1")
    edges = [float(start_km)]
    while edges[-1] < 2 * EARTH_RADIUS_KM:
        edges.append(edges[-1] * growth)
    return edges


def _cut(df: DataFrame, n: int, edges: Sequence[float], name: str) -> DataFrame:
    """``df`` in about ``n`` parts of equal size, whose numbers are in column ``name``; neighbours share a part.

    The column ``ROW`` tells rows apart.
    """
    def cube(edge: float) -> Column:
        return pack_cell(*[cell_index(c, edge) for c in sphere_xyz(F.col(LAT), F.col(LON))])

    order = df.withColumn(ROW, F.monotonically_increasing_id())  # rows of one place can be parted too
    parts = order.repartitionByRange(n, F.array(*[cube(e) for e in reversed(edges)]), LAT, LON, ROW)
    return parts.withColumn(name, F.spark_partition_id())


def _grouped(part: pd.DataFrame) -> pd.DataFrame:
    """The sites of a part with the number, the centre and the reach of their group."""
    leaves = Leaves(points_of(part), max(SITES_PER_LEAF, math.ceil(len(part) / GROUPS_PER_PART)))
    x, y, z, reach = np.repeat(np.column_stack([leaves.centres, leaves.reach]), leaves.sizes, axis=0).T
    number = np.repeat(np.arange(len(leaves.sizes)), leaves.sizes)
    # halving makes fewer than two groups for each that was asked for
    group = part[PART].iloc[0] * 2 * GROUPS_PER_PART + number
    return part.iloc[leaves.order].drop(columns=PART).assign(**{GROUP: group, "_x": x, "_y": y, "_z": z, "_reach": reach})


def apply_nearby(
    entities: DataFrame,
    sites: DataFrame,
    function: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
    *,
    radius: float | None = None,
    nearest: Sequence[str] = (),
    start_km: float = START_KM,
    growth: float = GROWTH,
    blocks: int | None = None,
    merge: Sequence[Column] = (),
    finish: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    finished: T.StructType | None = None,
) -> DataFrame:
    """``function`` of blocks of entities, each with the sites that matter to it and perhaps some more.

    Both tables have finite ``latitude`` and ``longitude``.  The sites that matter are all within
    ``radius`` km and, for each boolean column named in ``nearest``, the nearest one where it is true.
    With more than ``SITES_PER_CALL`` sites an entity comes in several calls, with other sites each time: ``function``
    gives partial results to be merged.  Without sites there is no result.

    With ``finish``, which makes rows of the schema ``finished`` from complete results, they are merged here: by the aggregates
    ``merge``, per entity, whose number ``function`` has to return in the column ``ROW``.  Results that are complete
    at once, as most are, are finished where they were made, without a shuffle.
    """
    spark = entities.sparkSession
    tasks, edges = compute_partitions(spark), level_edges(start_km, growth)
    parts = _cut(sites, tasks * PARTS_PER_TASK, edges, PART)
    doubles = [T.StructField(n, T.DoubleType()) for n in ("_x", "_y", "_z", "_reach")]
    grouped = T.StructType([*sites.schema, T.StructField(GROUP, T.IntegerType()), *doubles])
    spots = materialize(parts.groupBy(PART).applyInPandas(lambda part: _grouped(part)[grouped.names], grouped), "nearby-sites")
    known = spots.groupBy(GROUP, "_x", "_y", "_z", "_reach").agg(
        F.count("*").alias("n"), *[F.max(c).alias(c) for c in nearest]).collect()
    if not known:
        return spark.createDataFrame([], finished or schema)
    known = np.array(known, dtype=float)
    slices = math.ceil(known[:, 5].sum() / SITES_PER_CALL)
    places = materialize(_cut(entities, blocks or tasks * BLOCKS_PER_TASK, edges, BLOCK), "nearby-entities")

    def needs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            for block, rows in df.groupby(BLOCK).indices.items():
                needed = groups_needed(points_of(df.iloc[rows]), known[:, 1:4], known[:, 4], radius, known[:, 6:].T > 0)
                yield pd.DataFrame({BLOCK: block, GROUP: known[needed, 0].astype("int32")})

    whole = finish is not None and slices == 1
    result = finished if whole else schema

    def call(some: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(around):
            return pd.DataFrame(columns=result.names)
        found = function(some, around)
        return (finish(found) if whole else found)[result.names]

    pairs = places.select(BLOCK, LAT, LON).mapInPandas(needs, f"{BLOCK} int, {GROUP} int").distinct()
    around = spots.drop("_x", "_y", "_z", "_reach").join(F.broadcast(pairs), GROUP).withColumn(SLICE, F.col(GROUP) % slices)
    dealt = places.withColumn(SLICE, F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    # An explicit number of partitions: adaptive execution would merge them by their few bytes.
    left, right = (df.repartition(tasks * BLOCKS_PER_TASK, BLOCK, SLICE).groupBy(BLOCK, SLICE) for df in (dealt, around))
    found = left.cogroup(right).applyInPandas(call, result)
    if finish is None or whole:
        return found
    return found.groupBy(ROW).agg(*merge).mapInPandas(lambda parts: (finish(part)[finished.names] for part in parts), finished)

"""Nearest point of interest of each category, with no radius limit and without pairing entities with all sites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.geo import is_place
from sitelens.operators.around import Leaves, nearest_within_block, place_leaves, site_leaves
from sitelens.operators.surroundings import GROWTH, START_KM, apply_nearby, points_of

CATEGORY = "category"
NEAREST = "nearest_km"


def nearest_where(places: Leaves, points: np.ndarray, chosen: np.ndarray) -> np.ndarray | float:
    """Per place, in leaf order, the distance to the nearest of the chosen points, if there is one."""
    return nearest_within_block(places, site_leaves(points[chosen], places)) if chosen.any() else np.nan


def nearest_by_category(
    entities: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    categories: Mapping[str, Column | None],
    *,
    start_km: float = START_KM,
    growth: float = GROWTH,
    lat: str = "latitude",
    lon: str = "longitude",
    site_lat: str = "latitude",
    site_lon: str = "longitude",
    blocks: int | None = None,
) -> DataFrame:
    """Smallest rounded distance from each entity to a site of each category.

    Returns ``(*keys, category, nearest_km)`` for entities with both
    coordinates and categories with at least one located site.  Entities and sites are put
    in order by cubes with edges from ``start_km``, growing by ``growth``, and entities are cut into ``blocks``.
    """
    keys = list(keys)
    flags = [f"_w{i}" for i in range(len(categories))]
    chosen = [F.coalesce(F.lit(True) if cond is None else cond, F.lit(False)).alias(n) for n, cond in zip(flags, categories.values())]
    spots = sites.where(is_place(F.col(site_lat), F.col(site_lon))).select(
        F.col(site_lat).alias("latitude"), F.col(site_lon).alias("longitude"), *chosen).distinct()
    located = entities.where(is_place(F.col(lat), F.col(lon))).select(
        *keys, F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))

    def nearest(some: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        places, points = place_leaves(points_of(some)), points_of(around)
        return some[keys].iloc[places.order].assign(**{n: nearest_where(places, points, around[n].to_numpy(dtype=bool)) for n in flags})

    schema = T.StructType([*(located.schema[k] for k in keys), *(T.StructField(n, T.DoubleType()) for n in flags)])
    found = apply_nearby(located, spots, nearest, schema, nearest=flags, start_km=start_km, growth=growth, blocks=blocks)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias(CATEGORY), F.col(n).alias(NEAREST)) for c, n in zip(categories, flags)]))
    long = found.groupBy(*keys).agg(*[F.min(n).alias(n) for n in flags]).select(*keys, each.alias("_each"))
    return long.select(*keys, f"_each.{CATEGORY}", f"_each.{NEAREST}").where(F.col(NEAREST).isNotNull())

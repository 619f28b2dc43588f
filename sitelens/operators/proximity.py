"""Proximity features: counts, means and nearest distances around each entity.

A feature list is data.  ``proximity_features`` evaluates every site-side
condition once per site.  Entities meet the sites within the largest radius, and the nearest
ones however far, in compact blocks (``surroundings``).  There the sites are summed up
for many entities at once (``around``), so no row is made per pair.

Result rules, matching the feature definitions:

* counts are 0 when nothing qualifies (also for entities without
  coordinates), but NULL for every entity when there is no site at all;
* means are NULL when no site qualifies;
* nearest distances are NULL for entities without coordinates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.geo import is_place
from sitelens.functions.numeric import rounded_half_up
from sitelens.operators.around import place_leaves, site_leaves, sums_within
from sitelens.operators.nearest import nearest_where
from sitelens.operators.surroundings import ROW, apply_nearby, points_of


ANY = "_any"  # true for every site: each entity meets its nearest one, so those far from all sites get a result too


@dataclass(frozen=True)
class Count:
    """Sites within ``radius`` km (rounded distance ``<= radius``) meeting ``where``."""

    name: str
    radius: float
    where: Column | None = None


@dataclass(frozen=True)
class Mean:
    """Mean of ``value`` over sites within ``radius`` meeting ``where``, rounded to ``scale``."""

    name: str
    radius: float
    value: Column
    where: Column | None = None
    scale: int = 2


@dataclass(frozen=True)
class Nearest:
    """Distance to the nearest site meeting ``where``, with no radius limit."""

    name: str
    where: Column | None = None


def _true(cond: Column | None) -> Column:
    return F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))


def _shares(features: Sequence[Count | Mean | Nearest], key: str) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """What some sites add to each feature of some entities: a count, a sum for means, a distance for nearest sites."""
    kinds = [(type(f), getattr(f, "radius", None)) for f in features]  # tasks can't take the features' columns

    def shares(entities: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
        places, points = place_leaves(points_of(entities)), points_of(sites)
        spots = site_leaves(points, places)
        found = {c: entities[c].to_numpy()[places.order] for c in (ROW, key)}
        by_radius: dict[float, dict[str, np.ndarray]] = {}
        for i, (kind, km) in enumerate(kinds):
            counts = sites[f"_w{i}"].to_numpy(dtype=bool)
            if kind is Nearest:
                found[f"_a{i}"] = nearest_where(places, points, counts)
                continue
            columns = by_radius.setdefault(float(km), {})
            columns[f"_a{i}"] = counts[spots.order]
            if kind is Mean:
                value = np.where(counts, sites[f"_v{i}"].to_numpy(), 0.0)[spots.order]
                columns[f"_s{i}"] = np.where(np.isfinite(value), value, 0.0)
                columns[f"_x{i}"] = ~np.isfinite(value)
        for km, columns in by_radius.items():
            sums = sums_within(places, spots, km, np.column_stack(list(columns.values())).astype(float))
            found |= dict(zip(columns, sums.T))
        for i, (kind, _) in enumerate(kinds):
            if kind is Mean:  # a value that is no number leaves no mean
                found[f"_s{i}"] = np.where(found.pop(f"_x{i}") > 0, np.inf, found[f"_s{i}"])
            if kind is not Nearest:
                found[f"_a{i}"] = np.rint(found[f"_a{i}"]).astype("int64")
        return pd.DataFrame(found)

    return shares


def _results(features: Sequence[Count | Mean | Nearest], key: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The features from their complete shares."""
    scales = [(f.name, f.scale if isinstance(f, Mean) else None) for f in features]

    def results(found: pd.DataFrame) -> pd.DataFrame:
        out = {key: found[key]}
        for i, (name, scale) in enumerate(scales):
            out[name] = found[f"_a{i}"]
            if scale is not None:
                count = found[f"_a{i}"].to_numpy(dtype=float)
                out[name] = rounded_half_up(found[f"_s{i}"].to_numpy() / np.where(count > 0, count, np.nan), scale)
        return pd.DataFrame(out)

    return results


def proximity_features(
    entities: DataFrame,
    key: str,
    sites: DataFrame,
    features: Sequence[Count | Mean | Nearest],
    *,
    lat: str = "latitude",
    lon: str = "longitude",
    site_lat: str = "latitude",
    site_lon: str = "longitude",
    count_without_sites: int | None = None,
) -> DataFrame:
    """One row per row of ``entities``: ``key`` and the features in order.

    ``sites`` must already be restricted to the sites that count (open,
    operating, ...).  Sites with a NULL coordinate never pair but still make
    counts 0 rather than NULL; with no site at all counts are
    ``count_without_sites``.
    """
    # Evaluate every site-side condition and value once, before pairing.
    site_cols = {"latitude": F.col(site_lat), "longitude": F.col(site_lon), ANY: F.lit(True)}
    schema = T.StructType([T.StructField(ROW, T.LongType()), entities.schema[key]])
    finished, merged = T.StructType([entities.schema[key]]), [F.first(key).alias(key)]
    for i, f in enumerate(features):
        site_cols[f"_w{i}"] = _true(f.where)
        schema.add(f"_a{i}", T.DoubleType() if isinstance(f, Nearest) else T.LongType())
        finished.add(f.name, T.LongType() if isinstance(f, Count) else T.DoubleType())
        merged.append((F.min if isinstance(f, Nearest) else F.sum)(f"_a{i}").alias(f"_a{i}"))
        if isinstance(f, Mean):
            site_cols[f"_w{i}"] = _true(f.where) & f.value.isNotNull()
            site_cols[f"_v{i}"] = f.value.cast("double")
            schema.add(f"_s{i}", T.DoubleType())
            merged.append(F.sum(f"_s{i}").alias(f"_s{i}"))
    place = F.coalesce(is_place(F.col(lat), F.col(lon)), F.lit(False))
    located = entities.where(place).select(key, F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
    spots = sites.where(is_place(F.col(site_lat), F.col(site_lon))).select(*[c.alias(n) for n, c in site_cols.items()])
    nowhere = spots.isEmpty()
    none = count_without_sites if nowhere and sites.isEmpty() else 0
    without = (entities if nowhere else entities.where(~place)).select(
        key, *[F.lit(none if isinstance(f, Count) else None).cast(finished[f.name].dataType).alias(f.name) for f in features])
    if nowhere:
        return without
    found = apply_nearby(located, spots, _shares(features, key), schema,
                         radius=max((float(f.radius) for f in features if not isinstance(f, Nearest)), default=None),
                         nearest=[ANY, *[f"_w{i}" for i, f in enumerate(features) if isinstance(f, Nearest)]],
                         merge=merged, finish=_results(features, key), finished=finished)
    return found.unionAll(without)

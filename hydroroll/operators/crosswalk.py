"""Apportioning values from source units to target zones through crosswalks.

A crosswalk row says what share of a unit lies in a zone. The facts are
aggregated to one row per unit and year *before* they meet the crosswalk,
so the joins see no skew from busy units, and the crosswalk side is a small
dimension that Spark broadcasts when its measured size allows (static
statistics from the Parquet scan, or adaptive execution on the shuffled
side); beyond that size Spark falls back to a shuffled sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroroll.operators.aggregate import zero_sum



def dense_grid(zones: DataFrame, periods: DataFrame) -> DataFrame:
    """Every zone paired with every period, for reports that list zeros.

    Both inputs are distinct dimension keys (states and dataset-years), not
    facts; the grid is exactly the set of output rows the report must hold.
    """
    return periods.join(zones, how="cross")


def apportion(
    facts: DataFrame,
    crosswalk: DataFrame,
    on: str,
    zone: str,
    weight: str,
    value: str,
    periods: DataFrame,
    period_keys: Sequence[str] = ("dataset", "year"),
    out: str = "value",
) -> DataFrame:
    """Sum of ``weight x value`` per zone and period, with 0.0 for zones that
    receive nothing.

    ``facts`` has ``*period_keys, on, value``; the crosswalk ``on, zone,
    weight``. Crosswalk rows are matched exactly and count each time they
    occur; units outside the crosswalk are left out; weights are not
    rescaled. Every distinct zone of the crosswalk appears for every row of
    ``periods``; the facts must lie within those periods. Decimal weights and
    values give exact decimal sums.
    """
    keys = list(period_keys)
    contrib = (
        facts.select(*keys, on, value)
        .join(crosswalk.select(on, zone, weight), on)
        .select(*keys, zone, (F.col(weight) * F.col(value)).alias("_c"))
    )
    zones = crosswalk.where(F.col(zone).isNotNull()).select(zone).distinct()
    # A zero row for every zone and period enters the same aggregation as the
    # contributions, so zones that receive nothing sum to 0.0 without a
    # second shuffle for an outer join.
    zeros = dense_grid(zones, periods.select(*keys).distinct()).select(*keys, zone, F.lit(0).alias("_c"))
    return (
        zeros.unionByName(contrib.where(F.col(zone).isNotNull()))
        .groupBy(*keys, zone)
        .agg(F.sum("_c").alias(out))
    )


def apportion_by_year(
    facts: DataFrame,
    crosswalk_long: DataFrame,
    on: str,
    zone_keys: Sequence[str],
    weight: str,
    value: str,
    group: Sequence[str] = ("dataset",),
    out: str = "value",
) -> DataFrame:
    """INNER join on (unit, year) with a year-varying weight, summed by zone.

    ``crosswalk_long`` has ``on, *zone_keys, year, weight`` (one row per
    unit, zone and year). Returns ``*group, *zone_keys, year, out``.
    """
    contrib = (
        facts.select(*group, on, "year", value)
        .join(crosswalk_long.select(on, *zone_keys, "year", weight), [on, "year"])
        .select(*group, *zone_keys, "year", (F.col(weight) * F.col(value)).alias("_c"))
    )
    return contrib.groupBy(*group, *zone_keys, "year").agg(zero_sum("_c").alias(out))


def apportion_inner(
    facts: DataFrame,
    crosswalk: DataFrame,
    fact_key: str,
    crosswalk_key: str,
    carry: Sequence[str],
    value: str,
    weight: str | None = None,
    out: str = "value",
) -> DataFrame:
    """INNER join facts to crosswalk rows; multiply by ``weight`` if given.

    Without a weight each fact is copied whole to every zone of its unit.
    Returns one row per match with ``carry`` columns of the crosswalk and the
    contribution ``out``; other fact columns (``year``) are kept.
    """
    xw = crosswalk.select(F.col(crosswalk_key).alias(fact_key), *carry, *([weight] if weight else []))
    joined = facts.join(xw, fact_key)
    contrib = F.col(value) * F.col(weight) if weight else F.col(value)
    keep = [c for c in facts.columns if c not in (value, fact_key)]
    return joined.select(*keep, *carry, contrib.alias(out))


def match_zones(facts: DataFrame, zones: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """INNER join facts to zones on exact key equality.

    A fact row is repeated once per matching zone row: with a name-only key,
    a county name shared by k counties counts k times. A semi join would
    lose those repeats.
    """
    return facts.join(zones, on)


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """INNER join on all shared columns, NULL matching NULL, one copy of each."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural_join needs at least one shared column")
    cond = [left[c].eqNullSafe(right[c]) for c in shared]
    rest = [right[c] for c in right.columns if c not in shared]
    return left.join(right, cond).select(*[left[c] for c in left.columns], *rest)


def attach_geometry(layer: DataFrame, results: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Layer LEFT JOIN results: every shape is kept, unmatched values NULL."""
    return layer.join(results, on, "left")

"""Power plants whose county is misspelt or missing in some of their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroroll.functions.masks import valid_measure
from hydroroll.operators.aggregate import zero_sum


def bare_name(name: str) -> Column:
    """A name in small letters, without white space at either end."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def settled_counties(plants: DataFrame, county_layer: DataFrame) -> DataFrame:
    """(plant_id, county_geoid, votes, n_rows, n_recovered, wd_recovered), one row per plant.

    Every record votes for the county that it names, whatever its case and
    outer white space. The county with the most votes wins, the smallest id on
    a tie. Recovered are those records of a settled plant whose names, as they
    stand, are those of no county; ``wd_recovered`` is their withdrawal.

    Records are counted by plant and spelling first, so a plant with very many
    of them is one row per spelling in the joins.
    """
    spelt = plants.groupBy("plant_id", "state", "county").agg(F.count("*").alias("n"), zero_sum(valid_measure("wd_mgd")).alias("wd"))
    exact = county_layer.select(F.col("stusps").alias("state"), F.col("name").alias("county"), F.lit(True).alias("exact"))
    lost = F.col("exact").isNull()
    totals = spelt.join(exact, ["state", "county"], "left").groupBy("plant_id").agg(
        F.sum("n").alias("n_rows"), zero_sum(F.when(lost, F.col("n"))).cast("long").alias("n_lost"), zero_sum(F.when(lost, F.col("wd"))).alias("wd_lost")
    )
    named = county_layer.select("county_geoid", bare_name("stusps").alias("bare_state"), bare_name("name").alias("bare_county"))
    votes = spelt.select("plant_id", "n", bare_name("state").alias("bare_state"), bare_name("county").alias("bare_county"))
    votes = votes.join(named, ["bare_state", "bare_county"]).groupBy("plant_id", "county_geoid").agg(F.sum("n").alias("votes"))
    settled = votes.groupBy("plant_id").agg(F.min(F.struct((-F.col("votes")).alias("order"), "county_geoid", "votes")).alias("won"))
    found = F.col("won").isNotNull()
    return totals.join(settled, "plant_id", "left").select(
        "plant_id",
        "won.county_geoid",
        F.coalesce("won.votes", F.lit(0)).cast("long").alias("votes"),
        "n_rows",
        F.when(found, F.col("n_lost")).otherwise(0).cast("long").alias("n_recovered"),
        F.when(found, F.col("wd_lost")).otherwise(0.0).alias("wd_recovered"),
    )


def with_settled_counties(plants: DataFrame, settled: DataFrame, county_layer: DataFrame) -> DataFrame:
    """``plants`` with state and name of each plant's settled county; others keep what they have."""
    names = county_layer.select("county_geoid", F.col("name").alias("settled_county"), F.col("stusps").alias("settled_state"))
    chosen = settled.select("plant_id", "county_geoid").join(names, "county_geoid").drop("county_geoid")
    mended = {"county": F.coalesce("settled_county", "county"), "state": F.coalesce("settled_state", "state")}
    return plants.join(chosen, "plant_id", "left").withColumns(mended).select(*plants.columns)

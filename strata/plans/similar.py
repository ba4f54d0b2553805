"""Survey responses that resemble each other by their standardized ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.neighbours import nearest_neighbours
from strata.plans.survey import scaled
from strata.sources.tables import cut_lineage

NEIGHBOURS = 5


def nearest_responses(responses: DataFrame, features: list[str], k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` responses nearest to each one, on ``features``.

    ``responses`` holds one row per (respondent_id, submitted_at). Responses with the same
    ratings share a place, of which ``k`` + 1 are listed, and only places with fewer look
    for others. So the search grows with the number of different ratings, not of responses.
    """
    placed = responses.select("respondent_id", "submitted_at", F.array(*features).cast("array<double>").alias("at"))
    identity = F.struct("respondent_id", "submitted_at")
    number = F.row_number().over(Window.partitionBy("at").orderBy("respondent_id", "submitted_at"))
    listed = placed.withColumn("_n", number).where(F.col("_n") <= k + 1)
    places = listed.groupBy("at").agg(F.sort_array(F.collect_list(identity)).alias("members"))
    places = places.select(F.monotonically_increasing_id().alias("point"), "at", "members", (F.size("members") <= k).alias("seeks"))
    places = cut_lineage(places)

    there = places.select(F.col("point").alias("neighbour"), F.col("members").alias("others"))
    near = nearest_neighbours(places, k).join(there, "neighbour").select("point", "distance", F.explode("others").alias("other"))
    near = near.groupBy("point").agg(F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("near"))
    here = F.transform("members", lambda other: F.struct(F.lit(0.0).alias("distance"), other.alias("other")))
    lists = places.join(near, "point", "left").select("at", F.when(F.col("near").isNull(), here).otherwise(F.concat(here, "near")).alias("near"))

    others = F.filter("near", lambda one: one["other"] != identity)
    ranked = placed.join(lists, "at").select("respondent_id", "submitted_at", F.posexplode(F.slice(others, 1, k)).alias("_at", "one"))
    return ranked.select(
        "respondent_id",
        "submitted_at",
        (F.col("_at") + 1).alias("neighbour_rank"),
        F.col("one.other.respondent_id").alias("neighbour_respondent_id"),
        F.col("one.other.submitted_at").alias("neighbour_submitted_at"),
        F.col("one.distance").alias("distance"),
    )


def similar_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other responses most similar to each complete one, nearest first."""
    z, usable = scaled(spark, data_dir)
    return nearest_responses(z.dropDuplicates(["respondent_id", "submitted_at"]), usable)

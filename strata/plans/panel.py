"""Panel reports over the daily case and dose feeds.

Each public function with the signature ``(spark, data_dir)`` is a complete job:
it reads the feeds from ``data_dir`` with declared schemas and returns the
report as a lazy DataFrame. The ``*_of`` functions hold the logic as plain
``DataFrame -> DataFrame`` transforms so they can be reused on any source.

Text-to-number and text-to-date rules are the lenient ones of the original SQL
dialect (see :mod:`strata.functions.expressions`). Join and group keys match
exactly; LIKE and NOT IN filters ignore case only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.expressions import (
    blank_to_null,
    leading_integer_or_null,
    lenient_double,
    lenient_integer,
    not_in_ci,
    not_like_ci,
    parse_dmy,
    ratio_percent,
)
from strata.operators.running import join_with_running_total
from strata.operators.spread import tasks_for
from strata.sources import feeds
from strata.sources.tables import insert_by_position, recreate_table, table_for, upsert_latest, write_table

JOIN_KEYS = ["location", "date"]
AFRICA_ROLLUP_PATTERN = "%OWID_AFR%"
UK_PATTERN = "%United Kingdom%"
# Roll-up group names left out of the per-location death ranking.
EXCLUDED_GROUPS = ["Europe", "High income", "North America", "South America", "European Union"]

COVERAGE_TABLE = "population_vaccinated"
COVERAGE_VIEW = "population_vaccinated_view"


def _by_location() -> list[Column]:
    """Sort keys that list locations in order and can split the rows of a large one over tasks."""
    return [F.col("location"), parse_dmy("date"), F.col("reported_at")]


# ---------------------------------------------------------------- simple reports


def exclude_code_of(case: DataFrame, pattern: str = AFRICA_ROLLUP_PATTERN) -> DataFrame:
    return case.where(not_like_ci("iso_code", pattern))


def panel_exclude_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports except those whose code matches the African roll-up pattern."""
    return exclude_code_of(feeds.case_reports(spark, data_dir))


def listing_of(case: DataFrame) -> DataFrame:
    return (
        case.where(F.col("continent").isNotNull())
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy(*_by_location())
    )


def panel_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily case figures of rows that have a continent, by location."""
    return listing_of(feeds.case_reports(spark, data_dir))


def _uk_with_continent(case: DataFrame) -> DataFrame:
    return case.where(F.col("location").ilike(UK_PATTERN) & F.col("continent").isNotNull())


def death_percentage_of(case: DataFrame) -> DataFrame:
    return (
        _uk_with_continent(case)
        .select(
            "location",
            "date",
            "total_cases",
            "total_deaths",
            ratio_percent(lenient_double("total_deaths"), "total_cases").alias("death_percentage"),
        )
        .orderBy(*_by_location())
    )


def death_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per hundred cumulative cases for United Kingdom locations with a continent."""
    return death_percentage_of(feeds.case_reports(spark, data_dir))


def _infection_rate(case: DataFrame) -> DataFrame:
    return case.select(
        "location",
        "date",
        "population",
        "total_cases",
        ratio_percent("total_cases", "population").alias("infection_rate"),
    ).orderBy(*_by_location())


def infection_rate_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per hundred people by day for United Kingdom locations with a continent."""
    return _infection_rate(_uk_with_continent(feeds.case_reports(spark, data_dir)))


def infection_rate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per hundred people by day for every row, roll-up groups included."""
    return _infection_rate(feeds.case_reports(spark, data_dir))


def peak_infection_rate_of(case: DataFrame) -> DataFrame:
    return (
        case.where(F.col("continent").isNotNull())
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(ratio_percent("total_cases", "population")).alias("max_infection_rate"),
        )
        .orderBy(F.col("max_infection_rate").asc_nulls_first())
    )


def peak_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak cases and peak infection rate per location and population, lowest rate first."""
    return peak_infection_rate_of(feeds.case_reports(spark, data_dir))


def peak_deaths_location_of(case: DataFrame, excluded: list[str] = EXCLUDED_GROUPS) -> DataFrame:
    return (
        case.where(not_like_ci("iso_code", AFRICA_ROLLUP_PATTERN) & not_in_ci("location", excluded))
        .groupBy("location")
        .agg(F.max(lenient_integer("total_deaths")).alias("highest_death_count"))
        .orderBy(F.col("highest_death_count").desc_nulls_last())
    )


def peak_deaths_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative deaths per location, without the African code and five groups."""
    return peak_deaths_location_of(feeds.case_reports(spark, data_dir))


def peak_deaths_continent_of(case: DataFrame) -> DataFrame:
    return (
        case.where(F.col("continent").isNotNull())
        .groupBy("continent")
        .agg(F.max(lenient_integer("total_deaths")).alias("highest_death_count"))
        .orderBy(F.col("highest_death_count").desc_nulls_last())
    )


def peak_deaths_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single-row cumulative death count per continent, highest first."""
    return peak_deaths_continent_of(feeds.case_reports(spark, data_dir))


# ---------------------------------------------------------------- joined feeds


def panel_join_of(case: DataFrame, vacc: DataFrame) -> DataFrame:
    v = vacc.withColumnRenamed("reported_at", "vac_reported_at")
    return case.join(v, JOIN_KEYS, "inner").select(
        "iso_code",
        "continent",
        "location",
        "date",
        "population",
        "total_cases",
        "new_cases",
        "total_deaths",
        "reported_at",
        "new_vaccinations",
        "vac_reported_at",
    )


def panel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both daily feeds joined on exact location and date text, all columns kept."""
    return panel_join_of(feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir))


def daily_vaccinations_of(case: DataFrame, vacc: DataFrame) -> DataFrame:
    return (
        case.select("continent", "location", "date", "population")
        .join(vacc.select("location", "date", "new_vaccinations"), JOIN_KEYS, "inner")
        .select(
            "continent",
            "location",
            "date",
            "population",
            F.col("new_vaccinations").alias("new_vacc_per_day"),
        )
        .orderBy("location", "date")
    )


def daily_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined daily doses beside population, by location and date."""
    return daily_vaccinations_of(
        feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir)
    )


def rolling_rows(case: DataFrame, vacc: DataFrame, text_order: bool = False) -> DataFrame:
    """Joined rows with the per-location running dose total attached.

    The total at a row sums the lenient integers of ``new_vaccinations`` over the
    joined rows of its location whose parsed case date (or, with ``text_order``,
    whose raw date text) is at most the row's. See
    :func:`strata.operators.running.join_with_running_total` for the plan.
    """
    case_k = case.select("continent", "location", "date", "population")
    vacc_k = vacc.select("location", "date", "new_vaccinations")
    return join_with_running_total(
        case_k,
        vacc_k,
        keys=JOIN_KEYS,
        entity="location",
        value=lenient_integer("new_vaccinations"),
        order_of=None if text_order else parse_dmy,
        order_key="date",
        total_name="rolling_people_vaccinated",
    )


def rolling_vaccinations_of(case: DataFrame, vacc: DataFrame) -> DataFrame:
    return (
        rolling_rows(case, vacc)
        .select(
            "continent",
            "location",
            "date",
            "population",
            F.col("new_vaccinations").alias("new_vacc_per_day"),
            "rolling_people_vaccinated",
        )
        .repartitionByRange(tasks_for(case, vacc), "location", "date")
        .sortWithinPartitions("location", "date")
    )


def rolling_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily doses with the per-location running total, unfiltered, by location and date."""
    return rolling_vaccinations_of(
        feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir)
    )


def rolling_vaccinations_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running dose total ordered by the raw date text, as the original statement orders it."""
    rows = rolling_rows(
        feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir), text_order=True
    )
    return rows.select("location", "date", "new_vaccinations", "rolling_people_vaccinated")


def vaccination_coverage_of(case: DataFrame, vacc: DataFrame) -> DataFrame:
    with_continent = case.where(F.col("continent").isNotNull())
    return rolling_rows(with_continent, vacc).select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        "rolling_people_vaccinated",
        ratio_percent("rolling_people_vaccinated", "population").alias("percent_vaccinated"),
    )


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccinations as a percentage of population, for locations with a continent."""
    return vaccination_coverage_of(
        feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir)
    )


def coverage_rows_of(case: DataFrame, vacc: DataFrame) -> DataFrame:
    """The typed coverage rows: parsed date at midnight, blank doses as NULL."""
    with_continent = case.where(F.col("continent").isNotNull())
    return rolling_rows(with_continent, vacc).select(
        "continent",
        "location",
        parse_dmy("date").cast("timestamp_ntz").alias("date"),
        "population",
        F.when(blank_to_null("new_vaccinations").isNotNull(), lenient_integer("new_vaccinations")).alias(
            "new_vaccinations"
        ),
        "rolling_people_vaccinated",
    )


COVERAGE_SCHEMA_DDL = (
    "continent STRING, location STRING, date TIMESTAMP_NTZ, population BIGINT, "
    "new_vaccinations BIGINT, rolling_people_vaccinated BIGINT"
)


def coverage_load(spark: SparkSession, data_dir: str, table: str = COVERAGE_TABLE) -> DataFrame:
    """Rebuild the typed coverage table from both feeds, then report coverage from it.

    DROP TABLE IF EXISTS, CREATE TABLE with six typed columns, INSERT the joined
    rows, then query the stored table for the percentage. A rerun recreates the
    table, so it always holds exactly one copy of the rows.
    """
    from pyspark.sql.types import _parse_datatype_string

    case = feeds.case_reports(spark, data_dir)
    vacc = feeds.vaccination_reports(spark, data_dir)
    recreate_table(spark, table, _parse_datatype_string(COVERAGE_SCHEMA_DDL))
    insert_by_position(coverage_rows_of(case, vacc), table)
    stored = spark.table(table)
    return stored.withColumn(
        "percent_population_vaccinated", ratio_percent("rolling_people_vaccinated", "population")
    )


def coverage_view(spark: SparkSession, data_dir: str, view: str = COVERAGE_VIEW) -> DataFrame:
    """Save the coverage load query as a named view (no percentage) and read it."""
    rows = coverage_rows_of(feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir))
    rows.createOrReplaceTempView(view)
    return spark.table(view)


# ---------------------------------------------------------------- typing and validation


def typed_case_rows(case: DataFrame, *raw: str) -> DataFrame:
    """The case feed with typed columns, beside its ``raw`` columns."""
    return case.select(
        *raw,
        "iso_code",
        blank_to_null("continent").alias("continent"),
        "location",
        parse_dmy("date").alias("report_date"),
        "population",
        "total_cases",
        "new_cases",
        leading_integer_or_null("total_deaths").alias("total_deaths"),
        "reported_at",
    )


def typed_case_reports(
    spark: SparkSession,
    data_dir: str,
    table: str = "case_reports_typed",
    quarantine: str = "case_reports_quarantine",
) -> DataFrame:
    """Type the case feed; rows with unparseable dates go unchanged to a quarantine table."""
    case = feeds.case_reports(spark, data_dir)
    parsed = parse_dmy("date")
    write_table(case.where(parsed.isNull()), quarantine)
    typed = write_table(typed_case_rows(case).where(F.col("report_date").isNotNull()), table)
    return typed


def typed_vaccination_rows(vacc: DataFrame, *raw: str) -> DataFrame:
    """The dose feed with typed columns, beside its ``raw`` columns."""
    return vacc.select(
        *raw,
        "location",
        parse_dmy("date").alias("report_date"),
        leading_integer_or_null("new_vaccinations").alias("new_vaccinations"),
        "reported_at",
    )


def typed_vaccination_reports(
    spark: SparkSession,
    data_dir: str,
    table: str = "vaccination_reports_typed",
    quarantine: str = "vaccination_reports_quarantine",
) -> DataFrame:
    """Type the dose feed; rows with unparseable dates go unchanged to a quarantine table."""
    vacc = feeds.vaccination_reports(spark, data_dir)
    write_table(vacc.where(parse_dmy("date").isNull()), quarantine)
    return write_table(typed_vaccination_rows(vacc).where(F.col("report_date").isNotNull()), table)


def key_duplicates_of(df: DataFrame, table_name: str) -> DataFrame:
    """Keys (location, date) held by more than one row, with row and version counts.

    Identical rows are collapsed first (a partial aggregate, so copies never cross
    the network one by one); the second aggregate then counts rows, versions and
    distinct rows per key.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("location", "date")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count_distinct("reported_at").alias("n_versions"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            "location",
            "date",
            F.col("n_rows").cast("bigint"),
            F.col("n_versions").cast("bigint"),
            F.col("n_distinct_rows").cast("bigint"),
        )
    )


def panel_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report keys that occur more than once in either feed."""
    return key_duplicates_of(feeds.case_reports(spark, data_dir), "case_reports").unionByName(
        key_duplicates_of(feeds.vaccination_reports(spark, data_dir), "vaccination_reports")
    )


def continent_toll_of(case: DataFrame) -> DataFrame:
    peaks = (
        case.where(blank_to_null("continent").isNotNull())
        .groupBy("continent", "location")
        .agg(
            F.max("population").alias("population"),
            F.max("total_cases").alias("total_cases"),
            F.max(leading_integer_or_null("total_deaths")).alias("total_deaths"),
        )
    )
    counted = lambda column: F.sum(F.when(F.col("population").isNotNull(), F.col(column)))
    return peaks.groupBy("continent").agg(
        F.count("*").alias("n_locations"),
        *(F.sum(c).alias(c) for c in ("population", "total_cases", "total_deaths")),
        ratio_percent(F.sum("total_deaths"), F.sum("total_cases")).alias("death_percentage"),
        ratio_percent(counted("total_cases"), F.sum("population")).alias("infection_rate"),
        ratio_percent(counted("total_deaths"), F.sum("population")).alias("death_rate"),
    )


def continent_toll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak cases, deaths and population of each continent's locations, summed, with their rates.

    Infection and death rates leave out locations of unknown population.
    """
    return continent_toll_of(feeds.case_reports(spark, data_dir))


def unmatched_vaccinations_of(case: DataFrame, vacc: DataFrame) -> DataFrame:
    spelling = [F.lower(F.trim("location")).alias("_name"), parse_dmy("date").alias("_day")]
    reports = vacc.groupBy(*JOIN_KEYS).agg(
        F.count("*").alias("n"), F.sum(leading_integer_or_null("new_vaccinations")).alias("doses")
    )
    exact = case.select(*JOIN_KEYS).distinct().withColumn("_met", F.lit(True))
    similar = case.select(*spelling).distinct().withColumn("_similar", F.lit(True))
    joined = reports.join(exact, JOIN_KEYS, "left").select("*", *spelling).join(similar, ["_name", "_day"], "left")
    lost = F.col("_met").isNull()
    return (
        joined.groupBy("location")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(lost, F.col("n")).otherwise(0)).alias("n_lost"),
            F.sum(F.when(lost, F.col("doses"))).alias("lost_doses"),
            F.sum(F.when(lost & F.col("_similar"), F.col("n")).otherwise(0)).alias("n_recoverable"),
        )
        .where("n_lost > 0")
    )


def unmatched_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose reports without a case report of the same location and date text, per location.

    ``n_recoverable`` of them would join if outer spaces, letter case and date padding were ignored.
    """
    return unmatched_vaccinations_of(feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir))


def case_reports_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the case feed into a table holding the latest version of each location and date.

    Each input folder has a table of its own unless ``table`` names one.
    """
    table = table or table_for("case_reports_latest", data_dir)
    return upsert_latest(feeds.case_reports(spark, data_dir), table, JOIN_KEYS, "reported_at")

"""Readers for the project's input tables, each with a declared schema.

Declaring the schema avoids a footer-inference pass over every file and makes a
type drift in the feed fail loudly at read time instead of deep inside a job.
Every reader takes the folder that holds the tables, so the same code reads a
local copy, a cluster file system or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CASE_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("total_cases", T.LongType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("total_deaths", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

VACCINATION_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("new_vaccinations", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

RATING_COLUMNS = [
    "variety_of_choice",
    "electronics",
    "furniture",
    "quality_of_service",
    "low_prices",
    "return_policy",
]

SURVEY_RESPONSES_SCHEMA = T.StructType(
    [T.StructField("respondent_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in RATING_COLUMNS]
    + [
        T.StructField("professional", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

CHOICE_ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("respondent_id", T.LongType()),
        T.StructField("choice_id", T.LongType()),
        T.StructField("alternative_id", T.LongType()),
        T.StructField("cloud_storage", T.StringType()),
        T.StructField("customer_support", T.StringType()),
        T.StructField("cloud_services", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("choice", T.IntegerType()),
    ]
)

MARKET_SCENARIOS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("alternative_id", T.LongType()),
        T.StructField("cloud_storage", T.StringType()),
        T.StructField("customer_support", T.StringType()),
        T.StructField("cloud_services", T.StringType()),
        T.StructField("price_n", T.DoubleType()),
    ]
)

SCENARIO_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("alternative_id", T.LongType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("new_value", T.StringType()),
    ]
)

SCHEMAS = {
    "case_reports": CASE_REPORTS_SCHEMA,
    "vaccination_reports": VACCINATION_REPORTS_SCHEMA,
    "survey_responses": SURVEY_RESPONSES_SCHEMA,
    "choice_answers": CHOICE_ANSWERS_SCHEMA,
    "market_scenarios": MARKET_SCENARIOS_SCHEMA,
    "scenario_changes": SCENARIO_CHANGES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple[int, int]:
    """Changes when the files of a table change: their rows, names, sizes and times, read without any column."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    total = read_table(spark, data_dir, name).agg(F.count("*"), F.sum(file.cast("decimal(38,0)"))).first()
    return int(total[0]), int(total[1] or 0)


def case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_reports")


def vaccination_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vaccination_reports")


def survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def choice_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "choice_answers")


def market_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_scenarios")


def scenario_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenario_changes")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, rejected: str | None = None) -> DataFrame:
    """Read comma-separated text with a header line.

    Quoted values may hold commas, line breaks and doubled quotes; ``NA``, quoted or not, is
    missing; all other text is kept as it is. As a record may span lines, a file is read by one
    task, so large imports should come as many files. Pass ``schema`` in production: inference
    costs an extra pass, and a header that does not match the schema is an error. With
    ``rejected``, a column of that name holds the text of records that do not fit the schema.
    """
    options = {"header": True, "nullValue": "NA", "escape": '"', "multiLine": True}
    if schema is None:
        return spark.read.options(**options, inferSchema=True).csv(path)
    if rejected:
        schema = T.StructType([*schema, T.StructField(rejected, T.StringType())])
        options["columnNameOfCorruptRecord"] = rejected
    return spark.read.options(**options, enforceSchema=False).schema(schema).csv(path)

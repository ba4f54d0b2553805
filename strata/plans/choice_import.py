"""Loading the choice experiment from comma-separated text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.feeds import CHOICE_ANSWERS_SCHEMA, csv_scan
from strata.sources.tables import cut_lineage, publish_table

ANSWERS_TABLE = "choice_answers_imported"
REJECTED_TABLE = "choice_answers_rejected"


def import_choice_answers(spark: SparkSession, path: str, table: str = ANSWERS_TABLE, rejected: str = REJECTED_TABLE) -> DataFrame:
    """Load the text files below ``path`` into a typed table and return it.

    One row per record, copies kept. Records with a value that does not fit its column, or
    with too few or too many values, go to the ``rejected`` table as text. A rerun replaces both tables.
    """
    # The text is parsed once; both tables are then filled from what was read.
    records = cut_lineage(csv_scan(spark, path, CHOICE_ANSWERS_SCHEMA, rejected="record").withColumn("file", F.input_file_name()))
    publish_table(records.where(F.col("record").isNotNull()).select("record", "file"), rejected)
    return publish_table(records.where(F.col("record").isNull()).drop("record", "file"), table)

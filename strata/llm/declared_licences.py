"""Which licence covers each file of a document collection, by its declared identifiers.

A file declares licences in lines such as ``# SPDX-License-Identifier: MIT``. Files without
one inherit from the nearest licence file of a directory above. Identifiers are taken as
written, so licences that no template knows are found too; ``licence_scan`` finds licences
by their wording instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.licence_scan import parent
from strata.sources.feeds import table_path

DECLARATION = "(?is)SPDX-License-Identifier:(.*)"
#: White space and the end of a comment after an identifier.
COMMENT_END = r"(?<!\s)\s*+(?:\*/|-->)?\s*+$"
LICENCE_NAME = r"(?i)(?:^|/)(?:licen[sc]e|copying)(?:\.[^/]*)?$"

DECLARED_LICENCES_SQL = r"""
WITH lines AS (
  SELECT file_id, path, unnest(string_split(text, chr(10))) AS line FROM document_files),
notices AS (
  SELECT DISTINCT file_id, path, regexp_replace(path, '/?[^/]*$', '') AS directory,
         trim(regexp_replace(trim(regexp_extract(line, '(?i)spdx-license-identifier:(.*)', 1), E' \t\r'), '(\*/|-->)$', ''), E' \t\r') AS licence
  FROM lines WHERE contains(lower(line), 'spdx-license-identifier:')),
licensed AS (
  SELECT directory, list_sort(list(DISTINCT licence)) AS licences FROM notices
  WHERE licence <> '' AND regexp_matches(lower(split_part(split_part(path, '/', -1), '.', 1)), '^(license|licence|copying)$')
  GROUP BY directory),
own AS (SELECT file_id, list_sort(list(DISTINCT licence)) AS licences FROM notices WHERE licence <> '' GROUP BY file_id),
files AS (SELECT DISTINCT file_id, path, regexp_replace(path, '/?[^/]*$', '') AS directory FROM document_files),
near AS (
  SELECT f.file_id, arg_max(l.directory, length(l.directory)) AS directory, arg_max(l.licences, length(l.directory)) AS licences
  FROM files f JOIN licensed l ON l.directory = '' OR starts_with(f.directory || '/', l.directory || '/')
  GROUP BY f.file_id)
SELECT f.file_id, f.path,
       CASE WHEN own.licences IS NOT NULL THEN 'own' WHEN near.licences IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin,
       coalesce(own.licences, near.licences, []) AS licences,
       CASE WHEN own.licences IS NULL THEN near.directory END AS licence_directory
FROM files f LEFT JOIN own USING (file_id) LEFT JOIN near USING (file_id)
"""


def declared_in(text: Column) -> Column:
    """The distinct licences that a text declares, in byte order; none for a null text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(DECLARATION))
    start = lambda line: F.regexp_replace(F.regexp_extract(line, DECLARATION, 1), r"^\s+", "")
    names = F.transform(lines, lambda line: F.regexp_replace(start(line), COMMENT_END, ""))
    return F.array_sort(F.array_distinct(F.filter(names, lambda name: name != "")))


def declared_licences(files: DataFrame) -> DataFrame:
    """``file_id``, ``path``, ``origin``, ``licences`` and ``licence_directory`` of each file (file_id, path, text).

    ``origin`` is ``own``, ``inherited`` (from ``licence_directory``) or ``none``. Rows with
    equal ids are copies of one file. A file with a null path inherits nothing. Texts are read
    once and only their identifiers are shuffled; each directory is looked up once, however
    many files it holds.
    """
    found = files.select("file_id", "path", declared_in(F.col("text")).alias("own")).dropDuplicates(["file_id"])
    found = found.withColumn("of", parent(F.col("path")))
    licensed = (
        found.where(F.col("path").rlike(LICENCE_NAME))
        .select(F.col("of").alias("directory"), F.explode("own").alias("licence"))
        .groupBy("directory")
        .agg(F.array_sort(F.collect_set("licence")).alias("above"))
    )
    steps = F.split("of", "/")
    upwards = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        found.where((F.size("own") == 0) & F.col("of").isNotNull())
        .select("of")
        .distinct()
        .select("of", F.explode(F.array_distinct(upwards)).alias("directory"))
        .join(licensed, "directory")
        .groupBy("of")
        .agg(F.max_by(F.struct("directory", "above"), F.length("directory")).alias("near"))
    )
    own = F.size("own") > 0
    return found.join(nearest, "of", "left").select(
        "file_id",
        "path",
        F.when(own, "own").when(F.col("near").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(own, F.col("own")).otherwise(F.coalesce("near.above", "own")).alias("licences"),
        F.when(~own, F.col("near.directory")).alias("licence_directory"),
    )


def file_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared or inherited licences of every file of the collections."""
    return declared_licences(spark.read.parquet(table_path(data_dir, "document_files")))

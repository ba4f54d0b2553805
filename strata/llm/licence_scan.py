"""Which licence covers each file: notices in its text, or the licence file of a directory above.

Whole files and the comments at their head are compared with full licence texts, and
lines that speak of a licence with known notices, by the cosine of sparse TF-IDF vectors;
how many files use each term is counted over the whole corpus. A file that is a licence
text licenses its directory, and so does a notice in a file named like a licence file.
Files without a licence of their own inherit from the nearest such directory. Everything
here is DataFrame functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import read_documents
from strata.sources.tables import cut_lineage

#: (licence, a notice that projects put into their files).
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
#: Full licence texts, each in a file named after its licence.
TEXTS = Path(__file__).parent / "licences"
#: A file or line is compared with licences if it holds one of these, as every licence text does.
NOTICE = r"(?i)licen[cs]|public domain|redistribution|hereby granted"
MIN_COSINE = 0.6
#: The same for full texts, which also have names and years of their own.
MIN_TEXT_COSINE = 0.8
#: Comments and blank lines at the head of a file.
HEADER = r"\A(?:[ \t]*+(?:(?:#|//|/?\*|--|;|%|<!--)[^\n]*+)?+\n)++"
#: Names of files that license their directory.
LICENCE_FILE = (
    r"(?i)(?:^|/)(?:[a-z0-9.]+[-_])?(?:un)?(?:licen[cs]es?|copying)(?:[-_][a-z0-9]+(?:\.[0-9]+)*)*"
    r"(?:\.(?:txt|md|rst|html?|lesser|lib|mit|bsd|apache|gpl))?$"
)
#: What a licence was found in; the first of these counts.
WHOLE, HEAD, LINE = range(3)


def licence_texts() -> list[tuple[str, str]]:
    """(licence, full text) of known licences."""
    texts = {file.stem: file.read_text("utf-8") for file in sorted(TEXTS.glob("*.txt"))}
    # Apart from its name and one section, the Affero licence has the text of GPL-3.0.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return sorted(texts.items())


def terms(text: Column) -> Column:
    """Lower-cased words and numbers; version numbers stay whole."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), lambda term: term != "")


def _vectors(lines: DataFrame, weights: DataFrame, rarest: Column, key: list[str]) -> DataFrame:
    """(key, term, weight) with unit length; terms outside ``weights`` weigh as the rarest."""
    counted = lines.select(*key, F.explode(terms(F.col("line"))).alias("term")).groupBy(*key, "term").count()
    weighed = counted.join(F.broadcast(weights), "term", "left").withColumn(
        "weight", F.col("count") * F.coalesce("rarity", rarest)
    )
    length = weighed.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighed.join(length, key).select(*key, "term", (F.col("weight") / F.col("length")).alias("weight"))


def notices(files: DataFrame) -> DataFrame:
    """(path, licence, cosine, whole): the best licence of each file, ties by name.

    ``whole`` tells whether the file as a whole is that licence's text.
    """
    spark = files.sparkSession
    known_texts = [(licence, line, False) for licence, line in TEMPLATES] + [(*text, True) for text in licence_texts()]
    templates = spark.createDataFrame(
        [(i, *t) for i, t in enumerate(known_texts)], "template int, licence string, line string, full boolean"
    )
    known = sorted({t for (t,) in templates.select(F.explode(terms(F.col("line")))).collect()})
    used = F.array_intersect(terms(F.col("text")), F.array(*map(F.lit, known)))
    n = files.count()
    found = files.select(F.explode(used).alias("term")).groupBy("term").agg(F.log((1 + n) / (1 + F.count("*"))).alias("rarity"))
    # One row for each term of the templates, whatever the number of files.
    weights = spark.createDataFrame([(t,) for t in known], "term string").join(found, "term", "left")
    rarest = F.log(F.lit(1.0 + n))
    weights = cut_lineage(weights.select("term", (F.coalesce("rarity", rarest) + 0.1).alias("rarity")))
    part = lambda kind, line: F.struct(F.lit(kind).alias("kind"), line.alias("line"))
    parts = F.concat(
        F.array(part(WHOLE, F.col("text")), part(HEAD, F.regexp_extract("text", HEADER, 0))),
        F.transform(F.array_distinct(F.split("text", "\n")), lambda line: part(LINE, line)),
    )
    lines = (
        files.where(F.col("text").rlike(NOTICE))
        .select("path", F.inline(parts))
        .where(F.col("line").rlike(NOTICE))
        .withColumn("full", F.col("kind") != LINE)
        .withColumn("line_id", F.xxhash64("line", "full"))
    )
    # A notice that stands in thousands of files is compared once.
    distinct = cut_lineage(lines.select("line_id", "full", "line").distinct())
    mine = _vectors(distinct, weights, rarest, ["line_id", "full"])
    theirs = _vectors(templates, weights, rarest, ["template", "full"]).withColumnRenamed("weight", "other")
    cosines = (
        mine.join(F.broadcast(theirs), ["term", "full"])
        .groupBy("line_id", "template", "full")
        .agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"))
        .where(F.col("cosine") >= F.when(F.col("full"), MIN_TEXT_COSINE).otherwise(MIN_COSINE))
        .join(F.broadcast(templates.select("template", "licence")), "template")
    )
    best = cosines.groupBy("line_id").agg(F.min(F.struct((-F.round("cosine", 9)).alias("lack"), "licence")).alias("best"))
    return (
        lines.select("path", "kind", "line_id")
        .join(best, "line_id")
        .groupBy("path")
        .agg(F.min(F.struct("kind", "best")).alias("first"))
        .select(
            "path",
            "first.best.licence",
            (-F.col("first.best.lack")).alias("cosine"),
            (F.col("first.kind") == WHOLE).alias("whole"),
        )
    )


def parent(path: Column) -> Column:
    """The directory of a path, ``''`` at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame) -> DataFrame:
    """``path``, ``licence``, ``cosine`` and ``licensed_by`` for each row of ``files`` (path, text).

    ``licensed_by`` is the file itself or the directory that the licence comes from. Files
    with neither have nulls. A null text has no notice, a null path inherits nothing.
    If several licence files share a directory, the one most like its notice counts, then
    the first by name. Rows with equal paths should be one file.
    """
    files = files.select("path", "text")
    own = cut_lineage(notices(files.where("path IS NOT NULL")))
    licensed = own.where(F.col("whole") | F.col("path").rlike(LICENCE_FILE)).groupBy(parent(F.col("path")).alias("directory")).agg(
        F.min(F.struct((-F.col("cosine")).alias("lack"), "path", "licence")).alias("by")
    )
    directories = files.where("path IS NOT NULL").select(parent(F.col("path")).alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        directories.select(F.col("directory").alias("of"), F.explode(F.array_distinct(above)).alias("directory"))
        .join(licensed, "directory")
        .groupBy("of")
        .agg(F.max(F.struct(F.length("directory"), "directory", "by")).alias("near"))
        .select("of", "near.directory", F.col("near.by.licence").alias("above"), (-F.col("near.by.lack")).alias("above_cosine"))
    )
    return (
        files.select("path", parent(F.col("path")).alias("of"))
        .join(own.drop("whole"), "path", "left")
        .join(inherited, "of", "left")
        .select(
            "path",
            F.coalesce("licence", "above").alias("licence"),
            F.coalesce("cosine", "above_cosine").alias("cosine"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("directory")).alias("licensed_by"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document, with its collection and language as directories."""
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), "doc_id")
    found = scan_licences(read_documents(spark, data_dir).select(path.alias("path"), "text"))
    return found.select(F.substring_index("path", "/", -1).cast("long").alias("doc_id"), "*")

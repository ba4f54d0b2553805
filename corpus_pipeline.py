"""Corpus preparation: the documents table through each stage in turn.

Every stage reads all that the stage before it kept. Its result is written as
Parquet to the shared checkpoint folder, so a lost executor costs one stage's
tasks and not the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontaminate, disclosure, jaccard_join, quality_ledger
from strata.llm.frames import read_documents, with_row_keys
from strata.sources.feeds import table_path
from strata.sources.tables import cut_lineage


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    markers = quality_ledger.markers_for(spark, docs, sf_dir)
    return quality_ledger.ledger(docs, markers=markers).where(quality_ledger.passes()).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id, null ids last."""
    rows = with_row_keys(docs)
    groups = jaccard_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    chosen = groups.groupBy("component_id").agg(first).select("first._row")
    return rows.join(chosen, "_row", "left_semi").select(docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by the names of its kinds."""
    return disclosure.sanitise(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, each checked to decode to its text."""
    ranks = byte_bpe.default_ranks()
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("decodes"),
    )


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; the last one's rows are the result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

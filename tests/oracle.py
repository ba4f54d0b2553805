"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "case_reports",
    "vaccination_reports",
    "survey_responses",
    "choice_answers",
    "market_scenarios",
    "scenario_changes",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 10.0 ** -places:
            return 0.0
        return float(f"{v:.{places + 3}g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple]) -> None:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).items())[:5]
    only_duck = list((b - a).items())[:5]
    assert not only_spark and not only_duck, (
        f"{len(spark_rows)} vs {len(duck_rows)} rows; only in spark {only_spark}; only in duckdb {only_duck}"
    )

"""Declared licences and their inheritance, against DuckDB and on files made up for the test."""

from __future__ import annotations

import pytest

from strata.llm.declared_licences import DECLARED_LICENCES_SQL, declared_licences, file_licences
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    con = duck(data_dir)
    con.execute(f"CREATE VIEW document_files AS SELECT * FROM read_parquet('{data_dir}/document_files.parquet')")
    assert_same_rows(rows_of_spark(file_licences(spark, data_dir)), rows_of_duck(con, DECLARED_LICENCES_SQL))


def test_nearest_licence_file_counts(spark):
    notice = "SPDX-License-Identifier:"
    files = [
        (1, "a/LICENSE.txt", f"{notice} Top-1\n<!-- {notice.lower()}  Also-2 --> \n/* {notice} */"),
        (2, "a/src/x.py", "text"),
        (2, "a/src/x.py", "text"),
        (3, "a/src-old/Copying", f"# {notice} Old-1 OR Older-2\r"),
        (4, "a/src-old/deep/y", None),
        (5, "a/src-old/z", f"/* {notice} Mine-1 */\n{notice} Mine-1"),
        (6, "b/license/z", ""),
        (7, "b/license.d/LICENCE", "no identifier"),
        (8, None, "text"),
        (9, "a/not-LICENSE", f"{notice}{' ' * 50_000}Far-1{' ' * 50_000}x"),
    ]
    rows = declared_licences(spark.createDataFrame(files, "file_id long, path string, text string")).collect()
    got = {r.file_id: (r.origin, r.licences, r.licence_directory) for r in rows}
    assert len(rows) == 9
    assert got == {
        1: ("own", ["Also-2", "Top-1"], None),
        2: ("inherited", ["Also-2", "Top-1"], "a"),
        3: ("own", ["Old-1 OR Older-2"], None),
        4: ("inherited", ["Old-1 OR Older-2"], "a/src-old"),
        5: ("own", ["Mine-1"], None),
        6: ("none", [], None),
        7: ("none", [], None),
        8: ("none", [], None),
        9: ("own", [f"Far-1{' ' * 50_000}x"], None),
    }
    assert declared_licences(spark.createDataFrame([], "file_id long, path string, text string")).count() == 0

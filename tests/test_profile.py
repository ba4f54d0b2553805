"""Profiles and order statistics against NumPy on built inputs with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators.ordering import prefix_sum


def test_prefix_sum_is_global(spark):
    rows = [(i, (i * 7) % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(5)
    got = {r.k: r.off for r in prefix_sum(df, ["k"], "w", "off").collect()}
    run = 0
    for k, w in rows:
        assert got[k] == run
        run += w

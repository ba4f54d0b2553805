"""How many tasks share the rows of a shuffle.

A fixed number of tasks gives each more rows, and more to hold in memory, as tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one table that a task sorts or groups at a time.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks that can each take an equal share of the largest table: one for every core, or more."""
    rows = max(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))

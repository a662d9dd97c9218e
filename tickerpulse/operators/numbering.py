"""Numbering all rows of a table, 1..N, over many tasks.

A window without a partition key moves every row into one task.  Here the rows are
numbered within groups of the leading sort key, and a running total of the groups'
counts shifts each group behind those before it.  Only the counts meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: Column, order: list[Column], out: str = "R") -> DataFrame:
    """Number the rows 1..N by ``order``.

    ``group`` cuts the sorted rows into runs: it must never fall from one row to the
    next.  A prefix of the first sort column or a coarser step of it will do.  Its
    distinct values should be few against the rows, and none should hold most of them.
    """
    rows = df.withColumn("_group", group)
    earlier = Window.orderBy(F.asc_nulls_first("_group")).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_group").agg(F.count("*").alias("_n")).select(
        F.col("_group").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_group").orderBy(*order))
    return (rows.withColumn(out, within).join(counts, F.col("_group").eqNullSafe(F.col("_of")))
            .withColumn(out, (F.col("_before") + F.col(out)).cast("bigint")).drop("_group", "_of", "_before"))

"""Tables filed by day, of which single days are replaced.

Spark's dynamic overwrite replaces the days that have rows and leaves all others.  A day
that has no rows any more is replaced by an empty file, so no reader finds its old rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_days(rows: DataFrame, path: str, days: list[dt.date], column: str = "day") -> None:
    """Replace exactly ``days`` of the table at ``path`` by ``rows``, which hold no other day.

    ``rows`` may come from the same table: the old files go only after the new ones are written.
    """
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    empty = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
    for day in set(days) - filled:
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")


def erase_rows(table: DataFrame, path: str, gone: DataFrame, key: str, column: str = "day") -> list[dt.date]:
    """Erase the rows of ``table``, stored at ``path``, whose ``key`` is in ``gone``; returns the days that held any.

    Only those days are written again.
    """
    days = sorted(r[0] for r in table.select(column, key).join(gone, key, "left_semi").select(column).distinct().collect())
    if days:
        replace_days(table.where(F.col(column).isin(days)).join(gone, key, "left_anti").select(table.columns), path, days, column)
    return days

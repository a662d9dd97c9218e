"""Views that other sessions read.

A published view is an entry of the session catalog, so every session of the
application sees it, and with a shared metastore every application.  Its query is
also stored beside the data it reads.  A later application without that metastore
opens the view from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.sources.versioned import read_current, write_version


def publish_view(spark: SparkSession, name: str, query: str, folder: str | None = None) -> DataFrame:
    """Drop the view if present, create it over ``query``, and store the query in ``folder``."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"CREATE VIEW {name} AS {query}")
    if folder:
        write_version(spark.createDataFrame([(query,)], "query string").coalesce(1), f"{folder.rstrip('/')}/views/{name}")
    return spark.table(name)


def open_view(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """The view as it was last published into ``folder``, created in this session's catalog where it is missing."""
    stored = read_current(spark, f"{folder.rstrip('/')}/views/{name}")
    if stored is None:
        raise ValueError(f"no view {name} was published in {folder}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {stored.first()['query']}")
    return spark.table(name)

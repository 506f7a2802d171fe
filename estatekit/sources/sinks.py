"""Writing results: typed tables with full refresh, views, and clustered storage.

Tables are catalog tables with a declared schema (``VARCHAR(n)`` widths are
enforced by Spark on insert: a longer value is an error, never cut) and an
explicit location, so the definition survives a new session and a refresh
only replaces rows.
"""

from __future__ import annotations

import re
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or view name: {name!r}")
    return name


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(name)}")


def ensure_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]],
                 location: str) -> None:
    """Create the table with its declared columns if it is not defined yet."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(table)} ({ddl}) USING parquet "
              f"LOCATION {_quote_path(location)}")


def _typed(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    exprs = []
    for name, type_name in columns:
        base = "string" if type_name.upper().startswith(("VARCHAR", "CHAR")) else type_name
        exprs.append(F.col(f"`{name}`").cast(base).alias(name))
    return df.select(*exprs)


def append_table(df: DataFrame, table: str, columns: Sequence[tuple[str, str]], location: str) -> None:
    """Append rows, creating the table with declared types if it is absent."""
    ensure_table(df.sparkSession, table, columns, location)
    _typed(df, columns).write.insertInto(table, overwrite=False)


def replace_table(df: DataFrame, table: str, columns: Sequence[tuple[str, str]], location: str) -> str:
    """Full refresh: every old row is replaced by ``df``; the table definition stays.

    The rows go to a new folder under ``location``, under the same declared types,
    and the table is pointed at it once they are all written. A load that fails
    leaves the old rows in place. A rerun replaces again and never appends.
    Returns the new folder; folders of earlier loads stay until they are cleaned up.
    """
    spark, load = df.sparkSession, uuid.uuid4().hex
    ensure_table(spark, table, columns, f"{location}/empty")
    folder, loading = f"{location}/load-{load}", f"{table}_loading_{load}"
    ensure_table(spark, loading, columns, folder)
    try:
        _typed(df, columns).write.insertInto(loading)
    finally:
        spark.sql(f"DROP TABLE {loading}")  # the definition only: its folder is external
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_path(folder)}")
    spark.catalog.refreshTable(table)
    return folder


def publish_view(spark: SparkSession, view: str, select_sql: str) -> None:
    """Drop the view if present, then create it from ``select_sql``."""
    spark.sql(f"DROP VIEW IF EXISTS {_check_name(view)}")
    spark.sql(f"CREATE VIEW {view} AS {select_sql}")


def point_view(spark: SparkSession, view: str, select_sql: str) -> None:
    """Switch the view to ``select_sql`` in one step: readers see the old rows or the new ones."""
    spark.sql(f"CREATE OR REPLACE VIEW {_check_name(view)} AS {select_sql}")


def write_clustered(df: DataFrame, path: str, partition_col: str, order_keys: Sequence[str],
                    num_partitions: int | None = None) -> None:
    """Store for drill-down: one folder per ``partition_col`` value, rows ordered by ``order_keys``.

    Rows are range-partitioned on the drill-down keys and sorted within each
    task, so every file holds one contiguous, sorted key range and a large
    territory is spread over many tasks instead of one. ``path`` must be a new
    folder. Folders are named ``is-<value>``, or ``none`` for NULL, so an empty text and
    NULL have a folder each, and the files keep the column itself. The
    number of ranges defaults to the session's ``spark.sql.shuffle.partitions``,
    which a cluster sizes for its data.
    """
    keys = [F.col(k).asc_nulls_first() for k in order_keys]
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{partition_col}_folder"
    # Never NULL or empty, or the writer would sort the rows again and lose their order.
    name = F.coalesce(F.concat(F.lit("is-"), F.col(partition_col).cast("string")), F.lit("none"))
    (df.withColumn(folder, name)
       .repartitionByRange(parts, *keys)
       .sortWithinPartitions(folder, *keys)
       .write.partitionBy(folder)
       .parquet(path))

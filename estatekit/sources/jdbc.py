"""Reading a query result from a relational database over JDBC, in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, query: str | None = None, table: str | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10_000, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's JDBC source.

    A parallel read needs a numeric ``partition_column`` with bounds: Spark
    then issues ``num_partitions`` range queries, one per task. The bounds
    only split the range; rows outside them are still read. A ``query`` is
    wrapped as a derived table so that it can be split the same way.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    opts = {"url": url, "fetchsize": str(fetch_size)}
    source = table if table is not None else f"({query}) AS q"
    opts["dbtable"] = source
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    opts.update(properties or {})
    return opts


def read_query(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or query result from a database as a DataFrame."""
    opts = jdbc_options(url, query, table, partition_column, lower_bound, upper_bound,
                        num_partitions, fetch_size, properties)
    return spark.read.format("jdbc").options(**opts).load()

"""Reading the agency's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The agency's own tables; each is stored as ``<folder>/<name>.parquet``.
TABLES = (
    "building_hma", "cenest", "cenbldg", "cenunit",
    "survey", "survey_staff", "survey_responses",
    "form_events", "post_activity",
    "video", "menu", "video_changes",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; projections and filters reach the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, data_dir: str, names=TABLES) -> None:
    """Register each table as a temporary view named after it, for SQL users."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)

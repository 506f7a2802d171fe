"""Where jobs keep the tables they publish."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

from estatekit.sources.sinks import ensure_database


def store_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs publish: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/estatekit"


def job_database(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Catalog database and folder for the tables derived from ``data_dir``.

    Each input folder gets its own database, named after its last part and a
    digest of the full path, so refreshes of different data sets never mix.
    """
    path = data_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(path)).strip("_").lower()
    name = f"estatekit_{tag or 'data'}_{hashlib.sha256(path.encode()).hexdigest()[:10]}"
    ensure_database(spark, name)
    return name, f"{store_root(spark)}/{name}"

"""Where the library keeps what it writes.

Tables, staging data and streaming checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir``.  When a session has none (a local
test session, for example), the session's warehouse folder is used and set as
the checkpoint folder, so lineage cuts and tables land in the same place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, set from the warehouse folder when unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_loadwright"
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def new_token() -> str:
    """A short unique token for names of staging data and run databases."""
    return uuid.uuid4().hex[:12]


def run_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database for one run's tables under the shared folder and return its name."""
    name = f"lw_{label}_{new_token()}"
    location = f"{shared_folder(spark)}/databases/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run's files under the shared folder (created by the writer)."""
    return f"{shared_folder(spark)}/runs/{label}_{new_token()}"

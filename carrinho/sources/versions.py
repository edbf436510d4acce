"""Sets of stored tables that change together, or not at all.

Every version of a set is written to folders of its own. One small file then
names them, and readers follow the newest such file. A run that stops halfway
leaves the earlier version as it was, and can simply be started again. Folders
of earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carrinho.sources.files import object_store_uri, sink_parquet_tables

_LOG = "version long, run string, name string, path string"


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the newest version under ``root``, and its tables' folders; 0 if nothing is published yet."""
    try:
        log = spark.read.schema(_LOG).json(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0, {}
        raise
    last = log.orderBy("version", "run", ascending=False).first()
    if last is None:
        return 0, {}
    rows = log.where((log["version"] == last["version"]) & (log["run"] == last["run"])).collect()
    return last["version"], {r["name"]: f"{root}/{r['path']}" for r in rows}


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest version under ``root``, by name."""
    return {name: spark.read.parquet(path) for name, path in _newest(spark, object_store_uri(root.rstrip("/")))[1].items()}


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as the next version under ``root`` and return them as stored.

    The tables may be derived from the version they replace. One job at a time
    may publish under a root.
    """
    root, run = object_store_uri(root.rstrip("/")), uuid.uuid4().hex[:12]
    version, _ = _newest(spark, root)
    sink_parquet_tables(tables, f"{root}/tables/{run}")
    rows = [(version + 1, run, name, f"tables/{run}/{name}") for name in tables]
    spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").json(f"{root}/versions")
    return published_tables(spark, root)

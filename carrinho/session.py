"""Where jobs put the files they make.

Jobs that write (sinks, upserts, streams, checkpoints) work under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that every
executor sees the same files and a lost executor's work can be recomputed.
Each run takes a fresh sub-folder, so runs never overwrite one another.
"""

from __future__ import annotations

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``. With
    neither, a session on one machine gets a temporary folder; on a cluster,
    where executors would not see each other's files, this raises.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="carrinho-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/carrinho/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder (eagerly) and return the cut-lineage copy.

    Use before reading a result twice when its values must agree (floating
    sums) or to keep iterative plans short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a table once and returns it as read back; all such tables go at the end.

    For plans of many steps with small results between them: few tasks read a
    small table back, however many wrote it, where a checkpoint keeps their
    number. Nothing that still reads the tables may leave the block.
    """
    folder, numbers = new_work_dir(spark, "steps"), itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

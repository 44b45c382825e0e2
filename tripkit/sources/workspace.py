"""Where jobs keep the files they write: stores, checkpoints, models.

Jobs write below the shared folder named by ``spark.checkpoint.dir`` so
every executor sees the same files and a lost executor loses nothing.
Only a local-mode session may fall back to a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: The private folder of this process, made when a local session names none.
_private_roots: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on a local session if missing."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_KEY, None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder shared by all executors"
            )
        if not _private_roots:
            _private_roots.append(tempfile.mkdtemp(prefix="tripkit-"))
        root = _private_roots[0]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

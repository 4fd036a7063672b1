"""Fresh folders on the cluster's shared storage, for outputs a job reads back.

The shared location is the checkpoint folder the cluster configures
(``spark.checkpoint.dir``), or else its warehouse; executors and the driver all see them,
unlike a machine-local folder, which is refused on a cluster. Folders made here are never
removed by this library.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def on_one_machine(master: str, path: str) -> bool:
    """Whether ``path`` is a local one, which the executors of a cluster needn't share."""
    return not re.match(r"local(\[|$)", master) and bool(re.match(r"(file:|[^:]*$)", path))


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse where none is configured.

    Raises ValueError on a cluster whose warehouse is a local path: name a folder that all
    executors share in ``spark.checkpoint.dir``.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if on_one_machine(spark.sparkContext.master, root):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {root} is local to a machine")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared root that does not exist yet, unique to this call."""
    return f"{shared_root(spark)}/lexispark/{name}-{uuid.uuid4().hex}"


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back: later steps don't repeat its work."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

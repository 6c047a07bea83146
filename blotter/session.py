"""Where jobs write the tables they produce.

Written tables go under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names storage every executor
can reach, or under its warehouse folder where that is not set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or else one in its warehouse folder."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier call has returned."""
    return f"{shared_folder(spark)}/blotter/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage at a copy every executor can read, so a lost executor
    costs only its running tasks. The table stays until its folder is removed.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

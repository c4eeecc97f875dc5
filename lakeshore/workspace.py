"""Shared scratch space for jobs that must write intermediate tables.

Lineage is cut by writing to the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared, durable location.  Only when the session has
no such setting (a local run or a test) is a fresh local folder chosen; on a
cluster, where no other machine would see that folder, this is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
ROWS_PER_BATCH = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder: ``spark.checkpoint.dir`` as the session names it.

    The setting is only read.  A session without one that runs on this machine alone gets
    a fresh temporary folder as its checkpoint folder for the rest of its life; on a cluster,
    a ValueError is raised.
    """
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CONF} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="lakeshore-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    One job writes it; the returned DataFrame reads it back, so later stages
    start from durable files instead of recomputing (and survive lost
    executors).
    """
    spark = df.sparkSession
    path = new_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session)."""
    import os
    import zipfile

    key = id(spark.sparkContext)
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{tempfile.mkdtemp(prefix='lakeshore-pkg-')}/lakeshore.zip"
    with zipfile.ZipFile(target, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _shipped.add(key)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers, and send them at most ``ROWS_PER_BATCH`` rows at a time.

    Spark's usual 10,000 rows are meant for numbers; as many texts fill tens of
    megabytes, several times over, in each task.  A lower setting of the session stays.
    """
    ship_package(spark)
    rows = int(spark.conf.get(_BATCH_SETTING))
    if not 0 < rows <= ROWS_PER_BATCH:
        spark.conf.set(_BATCH_SETTING, ROWS_PER_BATCH)

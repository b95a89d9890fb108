"""Session helpers shared by every job.

Jobs never build their own SparkSession: the caller owns it.  They only pin
the SQL time zone to UTC (all calendar arithmetic in this library is UTC) and
find a shared folder for tables they write.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Make calendar functions (to_date, trunc, date_format) work in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach
    (HDFS, S3, ...).  Only a local-mode session without the setting gets a
    private temporary folder, so unit tests can run anywhere.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir() returns <dir>/<uuid>; its parent is the setting.
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="wardbook-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    name = f"wardbook-{label}-{uuid.uuid4().hex}"
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def stored(df: DataFrame, label: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, with Parquet's write ``options``, and read it back.

    What follows then neither repeats the work nor depends on the executors that did it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

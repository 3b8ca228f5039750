"""Session settings and the shared work folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows below which a dimension table is broadcast instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str = "local[*]", app: str = "gasflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect: UTC session time zone (so
    timestamp conversions never shift wall-clock times), AQE with skew-join
    splitting, and dynamic partition overwrite for the monthly stores."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their stores, quarantine tables and lineage cuts below it. On a
    local master with no setting, a fresh temporary folder is used instead.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="gasflow-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the work folder for one job run."""
    return f"{work_dir(spark)}/gasflow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension table only after checking its row count; a larger
    table is left to a shuffle join (and AQE's runtime choice)."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def fills_most_cores(df: DataFrame) -> bool:
    """Whether the rows lie in partitions for more than half of the cores.
    Those of one small file don't. A few idle cores cost less than moving all
    rows of a large table."""
    return 2 * df.select(F.spark_partition_id()).distinct().count() > df.sparkSession.sparkContext.defaultParallelism


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the checkpoint folder (reliable, survives
    executor loss) so later stages reread it instead of recomputing it."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Intermediate tables of one run, in a fresh folder below the shared work
    folder. They are compressed and columnar, and a table that is written again
    under its name replaces the one before, so a loop needs no more disk with
    every turn."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, new_run_dir(spark, name)
        self.versions: dict[str, int] = {}

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """Store ``rows``, which may be made from the table of that name, and
        read them back."""
        version = self.versions.get(name, -1) + 1
        rows.write.parquet(f"{self.folder}/{name}-{version}")
        self.drop(name)
        self.versions[name] = version
        return self.spark.read.parquet(f"{self.folder}/{name}-{version}")

    def drop(self, name: str) -> None:
        """Remove the table of that name, if this run has written one."""
        if name in self.versions:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}-{self.versions.pop(name)}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

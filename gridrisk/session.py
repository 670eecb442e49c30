"""Session-level helpers: table loading, size-checked broadcasts, shared work folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def plan_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded(df: DataFrame, max_rows: int, what: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``broadcast(df)`` after proving it is small.

    The proof is Catalyst's plan statistics (file sizes of the scan) when they are at
    most ``max_bytes``; otherwise the rows are counted and must be at most ``max_rows``.
    Only dimension tables (element catalogue, region boxes, vocabularies, per-group
    statistics) go through here; a larger table raises instead of being shipped to
    every executor.
    """
    if plan_size_bytes(df) <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to broadcast it")
    return F.broadcast(df)


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small metadata table to the driver, failing if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's).

    On a cluster the setting is required. A single-machine session (``local`` master)
    without one gets a fresh folder of its own, since there every task shares one disk.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
        d = tempfile.mkdtemp(prefix="gridrisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared work folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store_path(spark: SparkSession, name: str, tables: str) -> str:
    """The lasting folder of a product or model built from the tables at ``tables``.

    It lies in the session's warehouse, so later sessions find what earlier ones stored.
    """
    key = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/gridrisk/{name}-{key}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts the lineage as a checkpoint does; in addition Spark then knows the table's true
    size, so joins with small tables are broadcast and those with large ones are not.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it, unlike a
    cache or a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def new_run(store: str) -> str:
    """A folder below ``store`` for one run alone, so that runs at the same time do not meet."""
    return f"{store}/{uuid.uuid4().hex[:12]}"


def finished_run(spark: SparkSession, store: str, mark: str) -> str | None:
    """The newest folder of ``new_run`` below ``store`` whose last table, ``mark``, is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(store)):
        return None
    runs = [f"{store}/{run.getPath().getName()}" for run in fs.listStatus(path(store))]
    done = [(fs.getFileStatus(path(f"{run}/{mark}/_SUCCESS")).getModificationTime(), run)
            for run in runs if fs.exists(path(f"{run}/{mark}/_SUCCESS"))]
    return max(done)[1] if done else None


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` over the cluster's cores when it has fewer partitions.

    Archive tables often arrive as a few large Parquet row groups, which would leave
    the CPU-heavy parse of every file to a handful of tasks. Shuffling the file rows
    (before they are exploded to cells) costs about the size of the archive, far less
    than the cells after it. A listing that already has enough splits is left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[F.col(c) for c in cols])

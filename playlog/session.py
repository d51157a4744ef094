"""Session construction and the shared work folder.

Jobs that persist intermediate tables write them under the folder that the
cluster names in ``spark.checkpoint.dir``; that folder must live on shared
storage so that a lost executor never takes stored results with it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "playlog",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; Arrow batches are kept small because web pages
    are large rows.  The number of shuffle partitions is Spark's own unless given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: a job must never fall back to a
    machine-local folder on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/playlog/{name}-{uuid.uuid4().hex[:12]}"


def store_folder(spark: SparkSession, name: str, inputs: str) -> str:
    """The lasting folder of a job's store for one folder of inputs, under the shared checkpoint root.

    A later run over the same inputs finds what earlier runs stored, and a restarted
    stream its progress.
    """
    place = hashlib.sha256(inputs.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/playlog/{name}-{place}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that its path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the checkpoint root and read it back.

    This cuts the lineage like a checkpoint, but the rows are stored as
    compressed columns (a checkpoint stores serialized row objects), which
    matters for large intermediate tables.  The files live on shared storage,
    so they survive a lost executor.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"stage-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread_for_python(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread ``df`` over all cores when its scan yields fewer splits than cores.

    Python work (page parsing) runs one task per input split; a store written
    as a few large files would otherwise use only a few cores.  A large input
    has far more splits than cores and is left as it is, so nothing is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def spread_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread ``df`` by ``keys`` over as many tasks as a shuffle has partitions.

    Windows over the keys reuse this.  Their own shuffle would be merged by its compressed
    size into few tasks, and each of these sorts many times that size once per window.
    The keys are hashed in reverse, else Spark would drop this after a shuffle by the same keys.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *reversed(keys))

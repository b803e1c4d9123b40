"""Session helpers: a configured session for command-line runs, and the
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "subscriber-analytics") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    Jobs never depend on these settings for correctness; they only tune
    local and command-line runs. On a cluster, pass the master through
    spark-submit and leave `master` unset.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming state (seen emails, running counts) kept on local disk by
        # RocksDB rather than on the executor heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the session's checkpoint folder, or `spark.checkpoint.dir` when the
    context has none yet. A local-mode session without either gets a fresh
    temporary folder; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="subscriber-analytics-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for reliable checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    The rows are written once as Parquet under a new folder of the shared
    checkpoint folder and read back, so later stages read files: a lost
    executor costs a re-read, never a recomputation that could lay rows
    out differently. (An RDD checkpoint would compute the rows twice, once
    for the action and once for the checkpoint file.)
    """
    return Frames(df.sparkSession).keep(df)


class Frames:
    """Intermediate tables of one job, written as Parquet in the shared checkpoint folder.

    `keep` materialises a DataFrame and returns it read back from its files;
    `drop` deletes the files of a frame that nothing will read again, so a
    loop holds one generation of its data rather than all of them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._kept: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{checkpoint_dir(self._spark).rstrip('/')}/frames/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        frame = self._spark.read.schema(df.schema).parquet(path)
        self._kept.append((frame, path))
        return frame

    def drop(self, frame: DataFrame) -> None:
        for kept, path in self._kept:
            if kept is frame:
                location = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                location.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(location, True)
        self._kept = [(kept, path) for kept, path in self._kept if kept is not frame]

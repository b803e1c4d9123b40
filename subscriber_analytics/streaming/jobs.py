"""Streaming jobs: keep the users load, the dashboard counts, the daily
counts, the revenue report and the web API's users current as files land.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarted on the same folders resumes after its last committed batch.
Outputs are either Spark's exactly-once file sink, or per-batch folders
written by `foreachBatch` that a re-run of the same batch replaces rather
than appends to, so no batch is ever counted twice.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscriber_analytics.functions import business_date
from subscriber_analytics.operators import api_users, reports
from subscriber_analytics.operators.cleaning import CLEAN_COLUMNS, accepted_users, classify_users, rejected_users
from subscriber_analytics.operators.ordering import SOURCE_ORDER
from subscriber_analytics.session import Frames
from subscriber_analytics.sinks.catalog import BATCH_COLUMN as TABLE_BATCH
from subscriber_analytics.sinks.catalog import put_batch

BATCH_COLUMN = "batch_id"


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition; a re-run replaces it."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before `batch_id` wrote to `path`, or None before the first."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH_COLUMN) < F.lit(batch_id))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything the committed batches wrote, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


# ---- users load ---------------------------------------------------------------


def start_users_ingest(
    stream: DataFrame, users_path: str, rejects_path: str, checkpoint_root: str, available_now: bool = True,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Append accepted rows to `users_path` and quarantine rejects in `rejects_path`.

    Both use Spark's file sink, which commits each batch exactly once.
    """
    classified = classify_users(stream, keep=SOURCE_ORDER)
    accepted = accepted_users(classified).select("src_file", "line_no", *CLEAN_COLUMNS)
    rejects = rejected_users(classified)
    q_users = _writer(accepted, os.path.join(checkpoint_root, "users"), available_now).format("parquet").start(users_path)
    q_rejects = _writer(rejects, os.path.join(checkpoint_root, "rejects"), available_now).format("parquet").start(
        rejects_path
    )
    return [_run(q_users, wait), _run(q_rejects, wait)]


# ---- dashboard counts ----------------------------------------------------------


def start_dashboard_counts(
    stream: DataFrame, counts_path: str, rejects_path: str, checkpoint_root: str, available_now: bool = True,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Running user counts per plan and per country of accepted rows.

    The aggregate's state lives in the checkpoint; each batch replaces the
    published counts with the complete current result.
    """
    classified = classify_users(stream, keep=SOURCE_ORDER)
    accepted = accepted_users(classified)
    keys = accepted.select(
        F.inline(
            F.array(
                F.struct(F.lit("subscription").alias("panel"), F.col("subscription_type").alias("key")),
                F.struct(F.lit("country").alias("panel"), F.col("country").alias("key")),
            )
        )
    ).where(F.col("key").isNotNull())
    counts = keys.groupBy("panel", "key").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    q_counts = (
        _writer(counts, os.path.join(checkpoint_root, "counts"), available_now)
        .outputMode("complete")
        .foreachBatch(publish)
        .start()
    )
    q_rejects = _writer(rejected_users(classified), os.path.join(checkpoint_root, "rejects"), available_now).format(
        "parquet"
    ).start(rejects_path)
    return [_run(q_counts, wait), _run(q_rejects, wait)]


# ---- rows per business day with a lateness allowance ------------------------------


def start_signup_windows(
    stream: DataFrame, outcomes_path: str, checkpoint: str, allowance_days: int = 7, available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Classify each landed file as on time or late for its business day.

    A file is late when its business date is more than `allowance_days`
    before the largest business date of the files processed before it.
    Each batch writes one outcome row per file; the horizon is the largest
    business date of the earlier batches' outcomes.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = (
            batch.groupBy("src_file")
            .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
            .withColumn("business_date", business_date("src_file"))
            .orderBy("landed_at", "src_file")
        )
        # One row per file of this batch.
        per_file = files.collect()
        earlier = earlier_batches(spark, outcomes_path, batch_id)
        horizon = earlier.agg(F.max("business_date")).first()[0] if earlier is not None else None
        out = []
        for f in per_file:
            late = (
                horizon is not None
                and f.business_date is not None
                and f.business_date < horizon - _dt.timedelta(days=allowance_days)
            )
            out.append((f.src_file, f.landed_at, f.business_date, int(f.rows), bool(late)))
            if f.business_date is not None and (horizon is None or f.business_date > horizon):
                horizon = f.business_date
        schema = "src_file string, landed_at timestamp, business_date date, rows bigint, late boolean"
        write_batch(spark.createDataFrame(out, schema), outcomes_path, batch_id)

    query = _writer(stream, checkpoint, available_now).foreachBatch(process).start()
    return _run(query, wait)


def signup_windows(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Rows per business date: on-time rows and rows of late files."""
    outcomes = read_batches(spark, outcomes_path)
    return outcomes.groupBy("business_date").agg(
        F.sum(F.when(~F.col("late"), F.col("rows")).otherwise(F.lit(0))).cast("long").alias("rows"),
        F.sum(F.when(F.col("late"), F.col("rows")).otherwise(F.lit(0))).cast("long").alias("late_rows"),
    )


# ---- revenue report over a stream -----------------------------------------------


def start_subscription_summary(
    stream: DataFrame, firsts_path: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep the first complete row per exact email, across batches.

    The first row of each email lives in the streaming state store, so a
    later batch never replaces it. Rows are reduced to one per email before
    they are shuffled, however many share an address. Each batch writes the
    emails it touched; one touched again is written again with the same row.
    """
    view = reports.report_view(stream).dropna(subset=["email", "age", "monthly_spend"])
    firsts = _first_rows(view.select("email", F.struct(*SOURCE_ORDER, "subscription_type", "monthly_spend").alias("first")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, firsts_path, batch_id)

    query = _writer(firsts, checkpoint, available_now).outputMode("update").foreachBatch(publish).start()
    return _run(query, wait)


def _first_rows(rows: DataFrame) -> DataFrame:
    """One row per email: the smallest struct `first`, which begins with the source order."""
    return rows.groupBy("email").agg(F.min("first").alias("first"))


def subscription_summary_from_firsts(spark: SparkSession, firsts_path: str) -> DataFrame:
    """The revenue report over the kept first rows."""
    firsts = _first_rows(read_batches(spark, firsts_path)).select("first.*")
    return (
        firsts.groupBy("subscription_type")
        .agg(F.count(F.lit(1)).alias("nb_users"), F.sum("monthly_spend").alias("total_revenue"))
        .withColumn("avg_spend", F.col("total_revenue") / F.col("nb_users"))
    )


# ---- web API users over a stream -------------------------------------------------


def start_append_users(
    stream: DataFrame, table: str, refused_table: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append the users of accepted requests to `table`; refused requests go to `refused_table` with their reason.

    Other jobs may write to both tables (see `sinks.catalog.put_batch`). Ids
    continue from the largest in the table. Each micro-batch is a batch of
    the tables, named after the checkpoint, which numbers them. One that runs
    again after a stop replaces what it wrote, so no request is appended
    twice, and never touches other rows.
    """
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        label = f"{name}-{batch_id}"
        frames = Frames(spark)
        parsed = frames.keep(api_users.parse_requests(batch))
        refused = parsed.where(F.col("reason").isNotNull())
        put_batch(refused.select("request_id", "received_at", "body", "reason"), refused_table, label)
        start = 1
        if spark.catalog.tableExists(table):
            start = api_users.next_user_id(spark.table(table).where(F.col(TABLE_BATCH) != label))
        put_batch(api_users.users_of_requests(parsed, start), table, label)
        frames.drop(parsed)

    query = _writer(stream, checkpoint, available_now).foreachBatch(process).start()
    return _run(query, wait)

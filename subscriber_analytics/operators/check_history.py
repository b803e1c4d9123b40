"""Failures of the declared checks after each day of deliveries, from counts that add up.

A check counts rows without a value, values held by several rows or values
outside a list. All three follow from how many rows hold each value, and such
counts can be kept per delivery and added later. So a delivery is read once,
and earlier ones are not read again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAGED_MODEL = "stg_users_csv"
ANALYTICS_MODEL = "users_analytics"
PLAN = "subscription_type"


def value_counts(users: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Per `landed_date`, how many rows hold each value of the columns, as text and null included.

    The values of the plan column carry their rows' total spend as well.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
                (F.col("monthly_spend") if name == PLAN else F.lit(None).cast("decimal(18,2)")).alias("spend"),
            )
            for name in columns
        ]
    )
    return (
        users.select("landed_date", F.inline(cells))
        .groupBy("landed_date", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("spend").alias("spend"), F.count("spend").alias("n_spend"))
    )


def _analytics_changes(counts: DataFrame) -> DataFrame:
    """Values that enter (n = 1) and leave (n = -1) the model of users and mean spend per plan, by day."""
    per_day = (
        counts.where(F.col("column_name") == PLAN)
        .groupBy(F.col("value").alias("plan"), "landed_date")
        .agg(*[F.sum(name).alias(name) for name in ("n", "spend", "n_spend")])
    )
    by_day = Window.partitionBy("plan").orderBy("landed_date")
    row = F.struct(
        F.col("plan").alias(PLAN),
        F.sum("n").over(by_day).cast("string").alias("user_count"),
        (F.sum("spend").over(by_day).cast("double") / F.sum("n_spend").over(by_day)).cast("string").alias("avg_spend"),
    )
    rows = per_day.select("plan", "landed_date", row.alias("now")).withColumn("before", F.lag("now").over(by_day))

    def cells(version: str, n: int):
        return F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.col(f"{version}.{name}").alias("value"), F.lit(n).cast("long").alias("n"))
                for name in (PLAN, "user_count", "avg_spend")
            ]
        )

    left = F.when(F.col("before").isNotNull(), cells("before", -1)).otherwise(F.array())
    return rows.select("landed_date", F.inline(F.concat(cells("now", 1), left)))


def check_history(counts: DataFrame, checks: DataFrame, days: DataFrame) -> DataFrame:
    """Failures of every check after each day of `days.landed_date`, and how many of them that day brought.

    `counts` holds rows of `value_counts`; a value may have several per day.
    The checks name columns of the staged users or of the model per plan. Ids
    are given by the load and never fail. A value that repeats, or lies
    outside its list, is new on the first day it fails.
    """
    spark = checks.sparkSession
    changes = (
        counts.select(F.lit(STAGED_MODEL).alias("model"), "column_name", "value", "landed_date", "n")
        .unionByName(_analytics_changes(counts).withColumn("model", F.lit(ANALYTICS_MODEL)))
        .join(checks.dropDuplicates(["check_id"]), ["model", "column_name"])
    )
    value, kind = F.col("value"), F.col("check_name")
    listed = F.coalesce(F.array_contains("accepted_values", value), F.lit(False))
    concerned = (
        F.when(kind == "not_null", value.isNull()).when(kind == "unique", value.isNotNull()).otherwise(value.isNotNull() & ~listed)
    )
    # Rows of the same day count together, so a value's failures change with its first row of a day.
    by_day = Window.partitionBy("check_id", "value").orderBy("landed_date")
    held = F.sum("n").over(by_day)
    failing = (
        F.when(kind == "not_null", held).when(kind == "unique", (held > 1).cast("long")).otherwise((held > 0).cast("long"))
    )
    new = (
        changes.where(concerned)
        .withColumn("failing", failing)
        .withColumn("new", F.col("failing") - F.coalesce(F.lag("failing").over(by_day), F.lit(0)))
        .groupBy("check_id", "landed_date")
        .agg(F.sum("new").alias("new"))
    )
    # The declarations are configuration, and so few that each day can list them.
    ids = sorted({row.check_id for row in checks.select("check_id").collect()})
    if not ids:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    every = days.select("landed_date").distinct().withColumn("check_id", F.explode(F.array(*[F.lit(one) for one in ids])))
    so_far = F.sum("new_failures").over(Window.partitionBy("check_id").orderBy("landed_date"))
    return (
        every.join(new, ["check_id", "landed_date"], "left")
        .select("check_id", "landed_date", F.coalesce("new", F.lit(0)).cast("long").alias("new_failures"))
        .withColumn("failures", so_far)
        .join(checks.select("check_id", "model", "column_name", "check_name"), "check_id")
        .select("landed_date", "check_id", "model", "column_name", "check_name", "failures", "new_failures")
    )


HISTORY_SCHEMA = (
    "landed_date date, check_id int, model string, column_name string, check_name string, failures bigint, new_failures bigint"
)

"""Approximate aggregates: distinct counts, quantiles and frequent values.

Each is one pass whose state has a fixed size (a HyperLogLog++ register
set, a quantile summary, a bounded set of frequent-value counters), so the
shuffle stays small however many rows a group holds.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-empty `value` per `key`."""
    present = F.when(F.col(value) != F.lit(""), F.col(value))
    return df.groupBy(key).agg(F.approx_count_distinct(present, rsd).cast("double").alias("est"))


def approx_distinct_emails_by_country(users: DataFrame) -> DataFrame:
    """Estimated distinct non-empty emails per country."""
    return approx_distinct_by(users, "country", "email").withColumnRenamed("est", "est_emails")


def approx_spend_quantiles(users: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and estimated median and 90th percentile of spend per plan."""
    spend = F.col("monthly_spend").cast("double")
    q = F.percentile_approx(spend, [0.5, 0.9], accuracy)
    return users.groupBy("subscription_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "subscription_type",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


# Relative error of frequent-value counts, as a share of all rows counted.
FREQUENT_ERROR = 0.0005


def frequent_values(df: DataFrame, column: str, n: int = 20, error: float = FREQUENT_ERROR) -> DataFrame:
    """The `n` most frequent non-empty values with estimated counts (Misra-Gries).

    Every partition keeps at most `capacity = ceil(1 / error)` counters and
    trims them whenever they grow past four times that, so a task's memory
    is bounded whatever the number of distinct values; each trim lowers the
    kept counts by at most the partition's rows / (capacity + 1). The
    partition summaries (at most `capacity` rows each) are summed per value,
    so every estimate is at most the true count and at least the true count
    minus `error` times all rows.
    """
    capacity = math.ceil(1 / error)
    values = df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(""))).select(F.col(column).alias("value"))

    # Defined here so that it travels to the Python workers by value.
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            counts = counts.add(pdf["value"].value_counts(), fill_value=0)
            if len(counts) > 4 * capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts) > capacity:
            cut = counts.nlargest(capacity + 1).iloc[-1]
            counts = counts[counts > cut] - cut
        yield pd.DataFrame({"value": counts.index.astype(str), "count": counts.to_numpy(dtype="int64")})

    summaries = values.mapInPandas(summarize, "value string, count long")
    merged = summaries.groupBy("value").agg(F.sum("count").alias("count"))
    return merged.orderBy(F.col("count").desc(), F.col("value").asc()).limit(n)


def approx_top_cities(users: DataFrame, n: int = 20) -> DataFrame:
    """The most frequent cities of the users table, at most `n`, with estimated counts."""
    top = frequent_values(users, "city", n)
    return top.select(F.col("value").alias("city"), F.col("count").cast("double").alias("est_users"))

"""Per-user history across deliveries: plan versions and latest-row merges.

Both work per email, and one email (a placeholder address, say) may hold a
large share of all rows, so neither uses a window partitioned by email:

* the latest row per email is a `max_by` aggregate, combined map-side;
* plan versions need each row's predecessor. Rows get consecutive
  sequence numbers in (email, delivery order) order, which splits any hot
  email across tasks, and the predecessor is the row numbered one less,
  found by an equi-join on that unique number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.ordering import SOURCE_ORDER, assign_consecutive_ids


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """One row per key: the last in `order_by` order; columns are kept."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*").select(*df.columns)


def plan_change_history(rows: DataFrame, key: str = "email", value: str = "subscription_type") -> DataFrame:
    """One row per period a key stays on the same value, in delivery order.

    A version starts at a key's first row and wherever the value differs
    from the previous row's (nulls compare equal). valid_from is the
    landed_at of its first row, valid_to the next version's valid_from.
    """
    order = (key, *SOURCE_ORDER)
    seq = assign_consecutive_ids(rows.select(key, value, *SOURCE_ORDER), order, "_seq")
    prev = seq.select((F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_pkey"), F.col(value).alias("_pval"))
    linked = seq.join(prev, "_seq", "left")
    starts = linked.where(
        F.col("_pkey").isNull() | (F.col("_pkey") != F.col(key)) | ~F.col(value).eqNullSafe(F.col("_pval"))
    ).select(key, value, *SOURCE_ORDER)
    numbered = assign_consecutive_ids(starts, order, "_cid")
    first = numbered.groupBy(key).agg(F.min("_cid").alias("_first"))
    following = numbered.select(
        (F.col("_cid") - 1).alias("_cid"), F.col(key).alias("_nkey"), F.col("landed_at").alias("_next_from")
    )
    versions = numbered.join(first, key).join(following, "_cid", "left")
    valid_to = F.when(F.col("_nkey") == F.col(key), F.col("_next_from"))
    return versions.select(
        key,
        (F.col("_cid") - F.col("_first") + 1).cast("int").alias("version"),
        value,
        F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = "email") -> DataFrame:
    """Upsert: for each key, the later of the current row and the incoming rows.

    Order is delivery order (landed_at, src_file, line_no); merging the same
    rows twice gives the same table.
    """
    return keep_last(current.unionByName(incoming.select(*current.columns)), [key], SOURCE_ORDER)


def plan_migrations(versions: DataFrame, key: str = "email", value: str = "subscription_type") -> DataFrame:
    """How many keys moved from each plan to each other plan between consecutive versions.

    Each version is paired with the next version of the same key by an
    equi-join on (key, version), which stays even when one key holds many
    versions. Null plans are their own label.
    """
    current = versions.select(key, "version", F.col(value).alias("from_plan"))
    following = versions.select(key, (F.col("version") - 1).alias("version"), F.col(value).alias("to_plan"))
    moves = current.join(following, [key, "version"])
    return moves.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct(key).alias("users")
    )


def reactivation_rate(rows: DataFrame, key: str = "email", value: str = "subscription_type") -> DataFrame:
    """Per plan: keys first seen inactive on that plan, and how many arrive active in a later delivery.

    One aggregate per key finds its first inactive row and its last active
    delivery; a key is reactivated when that delivery comes after the one of
    the inactive row. Lines of the same file tell nothing about time. The plan is the one of the first inactive row.
    """
    order = F.struct(*[F.col(c) for c in SOURCE_ORDER])
    delivery = F.struct("landed_at", "src_file")
    inactive = ~F.col("is_active")
    per_key = rows.groupBy(key).agg(
        F.min(F.when(inactive, order)).alias("_first_off"),
        F.min(F.when(inactive, delivery)).alias("_off_delivery"),
        F.max(F.when(F.col("is_active"), delivery)).alias("_last_on"),
        F.min_by(F.col(value), F.when(inactive, order)).alias("_plan"),
    )
    flagged = per_key.where(F.col("_first_off").isNotNull()).select(
        F.col("_plan").alias(value),
        (F.col("_last_on").isNotNull() & (F.col("_last_on") > F.col("_off_delivery"))).alias("_back"),
    )
    return flagged.groupBy(value).agg(
        F.count(F.lit(1)).alias("inactive_users"),
        F.count_if("_back").alias("reactivated"),
        (F.count_if("_back") / F.count(F.lit(1))).cast("double").alias("reactivation_rate"),
    )


def user_changes(rows: DataFrame, compared: Sequence[str], key: str = "email") -> DataFrame:
    """What each delivered file added or changed per key: one row per key and file that made a difference.

    The last row of a key in a file counts. It is held against the key's row
    from the file before, found by consecutive numbers, so a key that comes
    in every file is split across tasks. `changed_columns` is empty for an
    insert; a file that repeats what is known gives no row.
    """
    per_file = keep_last(rows.select(key, *SOURCE_ORDER, *compared), [key, "src_file"])
    seq = assign_consecutive_ids(per_file, (key, "landed_at", "src_file"), "_seq")
    before = seq.select((F.col("_seq") + 1).alias("_seq"), F.struct(key, *compared).alias("_before"))
    known = F.coalesce(F.col(f"_before.{key}") == F.col(key), F.lit(False))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared])
    )
    changes = seq.join(before, "_seq", "left").select(
        key,
        "src_file",
        "landed_at",
        F.when(known, "update").otherwise("insert").alias("change"),
        F.when(known, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *compared,
    )
    return changes.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))

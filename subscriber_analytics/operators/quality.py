"""Data checks on loaded tables, the check report and table profiles.

`not_null`, `unique` and `accepted_values` follow the usual warehouse test
semantics: a check returns its failing rows (or failing values), and a
check passes when it returns nothing. The report evaluates all checks on
one model together: one aggregate for the null checks and one grouped
pass for every value-based check, instead of one query per check.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = "check_id int, model string, column_name string, check_name string, failures bigint, passed boolean"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null; '' and white space are not null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value held by two or more rows: value as text and row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-null value outside the list, compared as exact text, with its row count."""
    text = F.col(column).cast("string")
    return (
        df.where(text.isNotNull() & ~text.isin(*values))
        .groupBy(text.alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _declared(checks: DataFrame) -> list:
    """The declarations, which are configuration and shape the plan."""
    rows = checks.select("check_id", "model", "column_name", "check_name", "accepted_values").collect()
    for r in rows:
        if r.check_name not in ("not_null", "unique", "accepted_values"):
            raise ValueError(f"unknown check {r.check_name!r} (check {r.check_id})")
    return rows


def _model_failures(df: DataFrame, checks: list) -> list[DataFrame]:
    """Failure counts of every check declared on one model, as (check_id, failures) frames."""
    out = []
    null_checks = [c for c in checks if c.check_name == "not_null"]
    if null_checks:
        counts = df.agg(
            *[F.count_if(F.col(c.column_name).isNull()).alias(f"c{c.check_id}") for c in null_checks]
        )
        pairs = F.array(
            *[F.struct(F.lit(c.check_id).alias("check_id"), F.col(f"c{c.check_id}").alias("failures")) for c in null_checks]
        )
        out.append(counts.select(F.inline(pairs)))
    value_checks = [c for c in checks if c.check_name in ("unique", "accepted_values")]
    if value_checks:
        entries = []
        for c in value_checks:
            text = F.col(c.column_name).cast("string")
            if c.check_name == "accepted_values":
                fails = text.isNotNull() & ~text.isin(*(c.accepted_values or []))
            else:
                fails = text.isNotNull()
            entries.append(
                F.struct(
                    F.lit(c.check_id).alias("check_id"),
                    F.lit(c.check_name == "unique").alias("is_unique"),
                    F.when(fails, text).alias("value"),
                )
            )
        values = df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
        per_value = values.groupBy("check_id", "is_unique", "value").agg(F.count(F.lit(1)).alias("n"))
        failing = per_value.where(~F.col("is_unique") | (F.col("n") > 1))
        out.append(failing.groupBy("check_id").agg(F.count(F.lit(1)).alias("failures")))
    return out


def quality_report(models: Mapping[str, DataFrame], checks: DataFrame) -> DataFrame:
    """One row per declared check: failures (rows for not_null, values otherwise) and passed."""
    declared = _declared(checks)
    by_model = defaultdict(list)
    for c in declared:
        if c.model not in models:
            raise KeyError(f"check {c.check_id} names unknown model {c.model!r}")
        by_model[c.model].append(c)
    spark = checks.sparkSession
    failures = spark.createDataFrame([], "check_id int, failures bigint")
    for model, model_checks in by_model.items():
        for part in _model_failures(models[model], model_checks):
            failures = failures.unionByName(part.select(F.col("check_id").cast("int"), F.col("failures").cast("long")))
    totals = failures.groupBy("check_id").agg(F.sum("failures").alias("failures"))
    decl = checks.select("check_id", "model", "column_name", "check_name")
    report = decl.join(totals, "check_id", "left")
    failures_col = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return report.select(
        "check_id", "model", "column_name", "check_name", failures_col.alias("failures"), (failures_col == 0).alias("passed")
    )


def profile_table(df: DataFrame, declared: T.StructType | None = None) -> DataFrame:
    """Schema, row count and column count of a table, one row per column.

    Files such as Parquet report every column as nullable; pass the table's
    declared schema to report the declared types and nullability instead.
    """
    fields: list[T.StructField] = list((declared or df.schema).fields)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.nullable).alias("nullable"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(entries), "row_count", F.lit(len(fields)).alias("column_count"))


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] = ("id",)) -> DataFrame:
    """The first `n` rows in a repeatable order (a top-n, not a sample)."""
    return df.orderBy(*order_by).limit(n)

"""SQL for DuckDB that states what several jobs return.

Each `sql/<name>.sql` file is a query over the input tables registered as
views under their own names (raw_users, app_users, quality_checks, ...).
Shared building blocks (the classified raw rows, the loaded users table,
the report view and the inactivity rows) are files too and are added as
common table expressions where a query names them. The SQL is a second,
independent statement of each job, used to test the Spark jobs.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# White space removed by trimming, as an RE2 character class: tab, line feed,
# vertical tab, form feed, carriage return, U+001C-U+001F, space, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
TRIM_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Building blocks, in dependency order: name -> file.
_BLOCKS = (
    ("classified", "classified_users"),
    ("users_csv", "users_csv"),
    ("merged_users", "merged_users"),
    ("report_view", "report_view"),
    ("inactivity_rows", "inactivity_rows"),
)
_DEPENDS = {"users_csv": ("classified",), "merged_users": ("classified",), "inactivity_rows": ("report_view",)}

# Jobs whose result the SQL states, and the file holding it.
_QUERIES = {
    "clean_users": "clean_users",
    "rejected_users": "rejected_users",
    "assign_user_ids": "assign_user_ids",
    "load_audit": "load_audit",
    "count_users_table": "count_users_table",
    "check_not_null": "check_not_null",
    "check_unique": "check_unique",
    "check_accepted_values": "check_accepted_values",
    "quality_history": "quality_history",
    "email_case_collisions": "email_case_collisions",
    "file_reject_rates": "file_reject_rates",
    "reject_reason_summary": "reject_reason_summary",
    "late_file_report": "late_file_report",
    "daily_signups_by_plan": "daily_signups_by_plan",
    "spend_percentiles_by_plan": "spend_percentiles_by_plan",
    "plan_change_history": "plan_change_history",
    "incremental_upsert_users": "incremental_upsert_users",
    "plan_migration_matrix": "plan_migration_matrix",
    "reject_rate_trend": "reject_rate_trend",
    "spend_outliers_by_file": "spend_outliers_by_file",
    "active_flag_consistency": "active_flag_consistency",
    "reactivation_rate": "reactivation_rate",
    "country_label_variants": "country_label_variants",
    "user_change_feed": "user_change_feed",
    "monthly_revenue_movements": "monthly_revenue_movements",
    "restated_monthly_revenue": "restated_monthly_revenue",
    "plan_survival_curve": "plan_survival_curve",
    "anonymised_user_release": "anonymised_user_release",
    "delivery_lag_percentiles": "delivery_lag_percentiles",
    "email_domain_mix": "email_domain_mix",
    "streaming_ingest_users": "clean_users",
    "streaming_dashboard_counts": "streaming_dashboard_counts",
    "streaming_signup_windows": "streaming_signup_windows",
}


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return body.replace("@TRIM@", TRIM_PATTERN).strip().rstrip(";")


def _needed(sql: str) -> list[str]:
    wanted: set[str] = set()
    for name, _ in _BLOCKS:
        if re.search(rf"\b{name}\b", sql):
            wanted.add(name)
    for name in list(wanted):
        wanted.update(_DEPENDS.get(name, ()))
    return [name for name, _ in _BLOCKS if name in wanted]


def compose(file_name: str) -> str:
    """One runnable statement: the query with the building blocks it names."""
    body = _read(file_name)
    blocks = [f"{name} AS (\n{_read(f)}\n)" for name, f in _BLOCKS if name in _needed(body)]
    if not blocks:
        return body
    prefix = "WITH " + ",\n".join(blocks)
    if re.match(r"(?is)^with\s", body):
        return prefix + ",\n" + re.sub(r"(?is)^with\s+", "", body, count=1)
    return prefix + "\n" + body


def stated_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    return {name: compose(f) for name, f in _QUERIES.items()}

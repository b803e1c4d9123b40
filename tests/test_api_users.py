"""Posted user bodies: refusal reasons, appended ids and the JSON listing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

# Made-up request bodies for the test, one per rule.
BODIES = [
    (1, '{"name": "Ana", "email": "a@x.test"}', None),
    (2, '{"name": "Bo", "email": "b@x.test", "age": 40, "x": [1]}', None),
    (3, '{"name": null, "email": null}', None),
    (4, '{"name": "Cy", "email": "old@x.test", "email": "new@x.test"}', None),
    (5, '{\n  "name": "D\\u00e9",\n  "email": "d@x.test"\n}', None),
    (6, None, "invalid_json"),
    (7, "", "invalid_json"),
    (8, '{"name": "x", "email": "y"', "invalid_json"),
    (9, "[]", "not_object"),
    (10, "42", "not_object"),
    (11, '"hello"', "not_object"),
    (12, "null", "not_object"),
    (13, '{"email": "e@x.test"}', "missing_name"),
    (14, '{"name": "Fa"}', "missing_email"),
    (15, '{"name": 5, "email": "f@x.test"}', "bad_type"),
    (16, '{"name": "Gil", "email": {"a": 1}}', "bad_type"),
    (17, '{"name": "' + "n" * 101 + '", "email": "g@x.test"}', "name_too_long"),
    (18, '{"name": "' + "n" * 100 + '", "email": "' + "e" * 101 + '"}', "email_too_long"),
    (19, '{"name": "Ha", "email": "a@x.test"}', None),
]


def _requests(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(rid, base + dt.timedelta(hours=24 - rid), body) for rid, body, _ in BODIES]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")


def _python_reason(body):
    """The refusal rules stated with Python's json module."""
    import json as _json

    if body is None or body == "":
        return "invalid_json", None, None
    try:
        value = _json.loads(body, object_pairs_hook=lambda kv: ("object", dict(kv)))
    except ValueError:
        return "invalid_json", None, None
    if not (isinstance(value, tuple) and value[0] == "object"):
        return "not_object", None, None
    fields = value[1]
    if "name" not in fields:
        return "missing_name", None, None
    if "email" not in fields:
        return "missing_email", None, None
    name, email = fields["name"], fields["email"]
    if not all(v is None or isinstance(v, str) for v in (name, email)):
        return "bad_type", None, None
    if name is not None and len(name) > 100:
        return "name_too_long", None, None
    if email is not None and len(email) > 100:
        return "email_too_long", None, None
    return None, name, email


def test_append_job_writes_users_and_quarantine(spark):
    from subscriber_analytics.plans import warehouse

    db = f"api_job_{os.getpid()}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {db}")
    spark.createDataFrame(
        [(41, "Old", "old@x.test", None, None)], "id bigint, name string, email string, age int, created_at timestamp_ntz"
    ).write.saveAsTable(f"{db}.app_users")
    appended = warehouse.append_posted_users(_requests(spark), db).collect()
    accepted = [rid for rid, _, reason in BODIES if reason is None]
    assert sorted(r.id for r in appended) == list(range(42, 42 + len(accepted)))
    table = spark.table(f"{db}.app_users")
    assert table.count() == 1 + len(accepted)
    refused = spark.table(f"{db}.user_requests_refused").count()
    assert refused == len(BODIES) - len(accepted)

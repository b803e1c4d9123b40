"""Erase people who were not seen for long from every table that holds them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions import parse_date_strict, utc_date
from subscriber_analytics.operators.api_users import stated_email
from subscriber_analytics.operators.erasure import expired_people, hashed_people, person, without_people
from subscriber_analytics.plans.warehouse import USERS_TABLE_NAME
from subscriber_analytics.session import Frames
from subscriber_analytics.sinks.catalog import ensure_namespace, publish_table, refresh_table
from subscriber_analytics.sources.csv_text import scan_csv_records

LOG_TABLE = "erased_users"
COUNTS = ("raw_rows", "csv_records", "app_rows", "request_rows")


def erase_expired_users(
    raw: DataFrame,
    csv_lines: DataFrame,
    app_users: DataFrame,
    requests: DataFrame,
    database: str,
    cutoff: _dt.date,
    placeholder: str,
) -> DataFrame:
    """Write the four tables to `database` without anyone last seen before `cutoff`; return the log of the erased.

    A person is a normalised email. They are seen at a login, when added and
    when they post a request; rejected rows and requests count as well. All
    their records go, from `database.users_csv` too if it is there. Records
    of others stay as they are. The log names people by the SHA-256 of their
    email only, and no intermediate file of the job is left behind.

    Earlier snapshots of tables that were in `database` before still hold the
    erased until later refreshes replace them; the tables given as input are
    the caller's to retire.
    """
    spark = raw.sparkSession
    ensure_namespace(spark, database)
    frames = Frames(spark)
    breaks = F.length("record") - F.length(F.replace("record", F.lit("\n"), F.lit("")))
    records = frames.keep(
        scan_csv_records(csv_lines).select(
            "file_name",
            "line_no",
            (F.col("line_no") + breaks).alias("last_line"),
            person("email", placeholder).alias("person"),
            parse_date_strict("last_login").alias("seen"),
        )
    )
    of_row, of_request = person("email", placeholder), person(stated_email("body"), placeholder)
    seen = {
        "raw_rows": raw.select(of_row.alias("person"), parse_date_strict("last_login").alias("seen")),
        "csv_records": records.select("person", "seen"),
        "app_rows": app_users.select(of_row.alias("person"), F.to_date("created_at").alias("seen")),
        "request_rows": requests.select(of_request.alias("person"), utc_date("received_at").alias("seen")),
    }
    sightings = None
    for table, rows in seen.items():
        rows = rows.withColumn("table", F.lit(table))
        sightings = rows if sightings is None else sightings.unionByName(rows)
    expired = frames.keep(expired_people(sightings, COUNTS, cutoff))
    pieces, bits = hashed_people(expired)
    hashed = (frames.keep(pieces), bits)

    # A record with line breaks in its fields takes several lines of its file.
    gone = records.join(expired.select("person"), "person").select(
        "file_name", F.explode(F.sequence("line_no", "last_line")).alias("line_no")
    )
    publish_table(without_people(raw, expired, of_row, hashed), f"{database}.raw_users")
    publish_table(csv_lines.join(gone.hint("shuffle_hash"), ["file_name", "line_no"], "left_anti").select(*csv_lines.columns), f"{database}.csv_lines")
    publish_table(without_people(app_users, expired, of_row, hashed), f"{database}.app_users")
    publish_table(without_people(requests, expired, of_request, hashed), f"{database}.user_requests")
    loaded = f"{database}.{USERS_TABLE_NAME}"
    if spark.catalog.tableExists(loaded):
        refresh_table(without_people(spark.table(loaded), expired, of_row, hashed), loaded, on_empty="clear")
    log = f"{database}.{LOG_TABLE}"
    publish_table(expired.select(F.sha2("person", 256).alias("email_sha256"), "last_seen", *COUNTS), log)
    frames.drop(records)
    frames.drop(expired)
    frames.drop(hashed[0])
    return spark.table(log)

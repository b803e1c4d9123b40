"""Duplicate-account clusters: connected components of user rows linked by
shared identity keys.

Rows are linked through keys (a normalised email, or a name with a city and
a sign-up date). Rather than pairing the rows of a key with each other,
which is quadratic in the key's size, each row is linked to the smallest row
of the key. A placeholder email that holds a large share of the rows is joined
where its rows lie. Connected components of the links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.operators.components import HOT_SHARE, connected_components, join_per_key
from subscriber_analytics.operators.ordering import SOURCE_ORDER, assign_consecutive_ids
from subscriber_analytics.session import reliable_checkpoint

NODE = ("src_file", "line_no")


def identity_keys(nodes: DataFrame) -> DataFrame:
    """Edges from a node to each identity key it carries."""
    email_key = F.when(F.col("email") != F.lit(""), F.concat(F.lit("e:"), F.col("email")))
    person_key = F.when(
        (F.col("name") != F.lit("")) & F.col("city").isNotNull() & F.col("signup_date").isNotNull(),
        F.concat_ws("\u0001", F.lit("p"), F.col("name"), F.col("city"), F.col("signup_date").cast("string")),
    )
    edges = nodes.select("node", F.explode(F.array(email_key, person_key)).alias("key"))
    return edges.where(F.col("key").isNotNull())


def _links(edges: DataFrame) -> DataFrame:
    """Each node linked to the smallest node that shares one of its keys: never more links than edges.

    Keys that may hold more than one in HOT_SHARE of the edges, a few thousand at
    most, are found first and linked where their edges lie. The edges of
    all others move once, to be sorted by key.
    """
    frequent = edges.freqItems(["key"], 1 / HOT_SHARE).first()[0]
    is_hot = F.col("key").isin(list(frequent or []))
    hot = edges.where(is_hot)
    first = hot.groupBy("key").agg(F.min("node").alias("first"))
    cold = edges.where(~is_hot).withColumn("first", F.min("node").over(Window.partitionBy("key")))
    linked = hot.join(F.broadcast(first), "key").unionByName(cold)
    return linked.select(F.col("node").alias("left"), F.col("first").alias("right"))


def _clustered(nodes: DataFrame) -> DataFrame:
    """The nodes that are linked to others: `node` and `component`, the smallest node of its cluster."""
    return reliable_checkpoint(connected_components(_links(identity_keys(nodes))))


def duplicate_account_clusters(rows: DataFrame) -> DataFrame:
    """Per distinct row: its cluster's smallest (src_file, line_no) and the cluster size.

    Rows are numbered in (src_file, line_no) order first, so labels are
    plain longs whose minimum is the cluster's smallest row. Rows without
    links are clusters of their own and take no part in what follows.
    """
    keyed = rows.select(*NODE, "email", "name", "city", "signup_date")
    nodes = assign_consecutive_ids(keyed, NODE, "node", distinct=True)
    members = _clustered(nodes)
    size = F.count(F.lit(1))
    smallest = nodes.select(
        F.col("node").alias("component"), F.col("src_file").alias("cluster_file"), F.col("line_no").alias("cluster_line")
    )
    found = reliable_checkpoint(
        members.groupBy("component").agg(size.alias("n"), size.alias("cluster_size")).join(smallest, "component")
    )
    labelled = join_per_key(members, found, "component", members.count())
    return nodes.join(labelled, "node", "left").select(
        *NODE,
        F.coalesce("cluster_file", "src_file").alias("cluster_file"),
        F.coalesce("cluster_line", "line_no").alias("cluster_line"),
        F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"),
    )


def merged_user_profiles(rows: DataFrame, placeholder: str) -> DataFrame:
    """One profile per person: the rows of each cluster merged, with the latest known value of every field.

    The placeholder address links nobody and is nobody's email. Sign-up is
    the earliest and last login the latest of a person's rows. All other
    fields come from the last row in delivery order, texts from the last row
    that has one. A row delivered twice counts once.
    """
    own = F.when(F.col("email") != F.lit(placeholder), F.col("email")).otherwise(F.lit(""))
    people = assign_consecutive_ids(rows.withColumn("email", own), NODE, "node", distinct=True)
    clustered = people.join(_clustered(people), "node", "left")
    # Nodes are numbered by file and line, so this is the order of delivery.
    order = F.struct("landed_at", "node")

    def last_text(name: str):
        return F.coalesce(F.max_by(name, F.when(F.col(name) != F.lit(""), order)), F.lit("")).alias(name)

    emails = F.array_sort(F.collect_set(F.when(F.col("email") != F.lit(""), F.col("email"))))
    merged = clustered.groupBy(F.coalesce("component", "node").alias("cluster")).agg(
        F.min(F.struct(*NODE)).alias("first"),
        F.count(F.lit(1)).alias("records"),
        emails.alias("emails"),
        F.max_by(F.struct("age", "is_active", "monthly_spend"), order).alias("last"),
        *[last_text(name) for name in ("name", "country", "city", "subscription_type")],
        F.min("signup_date").alias("signup_date"),
        F.max("last_login").alias("last_login"),
    )
    return merged.select(
        F.col("first.src_file").alias("cluster_file"),
        F.col("first.line_no").alias("cluster_line"),
        "records",
        "emails",
        "name",
        "last.age",
        "country",
        "city",
        "signup_date",
        "last_login",
        "last.is_active",
        "subscription_type",
        "last.monthly_spend",
    )

"""Connected components of a graph given as a table of links, and joins that
stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import Frames

HOT_SHARE = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str | list[str], n_rows: int, count: str = "n") -> DataFrame:
    """Inner join of `rows` (of which there are `n_rows`) with a table holding one row per key.

    `per_key[count]` says how many of the rows carry the key. At most
    HOT_SHARE keys can each hold more than one in HOT_SHARE of the rows;
    those few are broadcast, so a key with a third of all rows is joined
    where its rows lie. The rest is joined by key. `rows` and `per_key` are
    read twice and should be cheap to read.
    """
    is_hot = F.col(count) > F.lit(n_rows // HOT_SHARE + 1)
    hot = F.broadcast(per_key.where(is_hot))
    cold = rows.join(hot.select(key), key, "left_anti").join(per_key.where(~is_hot), key)
    return rows.join(hot, key).unionByName(cold).drop(count)


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Label each linked node with the smallest node it can reach: columns `node`, `component`.

    Nodes may be of any type that can be ordered. Links are undirected;
    null ends and links of a node with itself are left out, so a node that
    has no other link is not returned.

    Each round points the larger neighbours of every node at the smallest
    node around it, first over all its neighbours, then over its smaller
    ones. A chain halves per round, so rounds grow with the logarithm of
    the longest path. The links of a round replace those of the last one.
    """
    frames = Frames(links.sparkSession)
    current = frames.keep(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    state = _fingerprint(current)
    while state[0]:
        n_links = state[0]
        both = current.select("high", "low", F.explode(F.array("high", "low")).alias("node"))
        around = both.groupBy("node").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n"))
        # A node's own value is the "low" end of its links to larger nodes, so the minimum includes it
        # wherever the node has a larger neighbour to pass it to.
        upward = current.withColumnRenamed("low", "node")
        raised = frames.keep(
            join_per_key(upward, around, "node", n_links)
            .select("high", F.col("least").alias("low"))
            .distinct()
        )
        frames.drop(current)
        below = raised.groupBy("high").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n"))
        lowered = join_per_key(raised, below, "high", n_links).select(
            F.explode(
                F.array(
                    F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low"))
                )
            ).alias("link")
        )
        current = frames.keep(lowered.select("link.*").where("high != low").distinct())
        frames.drop(raised)
        previous, state = state, _fingerprint(current)
        if state == previous:
            break
    nodes = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash sum of the links; equal for equal sets of links."""
    hashed = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), hashed).first())

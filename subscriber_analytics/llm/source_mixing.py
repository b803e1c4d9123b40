"""Mix documents of several sources to target weights, in whole blocks of words.

Each source gets a share of the mix by its weight, at most a fixed multiple of
its own size. The mix is divided into equal blocks, and the blocks go to the
sources by highest quotients (Sainte-Lague), so the quotas are whole numbers
that add up. Blocks shrink where the smallest source would hold only a few. A source is dealt into shards of bounded size; each shard gets
its part of the quota by the same rounding. In a shard the documents are laid
end to end in an order drawn from the seed, and the quota takes that many
blocks from the front, going round again if it exceeds the shard. Documents
are thus taken whole, but for one at the end of a quota.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.session import Frames

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 21
BLOCKS_AT_LEAST = 8


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def by_rank(weights: Sequence[float]) -> Callable[[list], list[float]]:
    """Weights given to the sources in order, starting again when they run out."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Shares of the total size by weight, none above `most` times its size; the excess is shared by weight again.

    A source is capped if its share exceeds its cap. Taken by rising cap per
    weight, no later source is capped before an earlier one, so one pass settles all.
    """
    targets = [0.0] * len(sizes)
    by_cap = sorted((at for at, weight in enumerate(weights) if weight > 0), key=lambda at: sizes[at] / weights[at])
    left, weight_left = float(sum(sizes)), float(sum(weights[at] for at in by_cap))
    for at in by_cap:
        targets[at] = min(float(most * sizes[at]), left * weights[at] / weight_left)
        left, weight_left = left - targets[at], weight_left - weights[at]
    return targets


def highest_quotients(weights: Sequence[float], seats: int) -> list[int]:
    """Sainte-Lague: `seats` go one by one to the highest of weight / (2 * seats held + 1).

    Starts from the rounded shares, which differ from the result by few seats,
    and corrects them by the same quotients.
    """
    total = sum(weights)
    if total <= 0:
        return [0] * len(weights)
    held = [int(weight / total * seats + 0.5) for weight in weights]
    missing = seats - sum(held)
    if missing > 0:
        queue = [(-weight / (2 * held[at] + 1), at) for at, weight in enumerate(weights) if weight > 0]
        heapq.heapify(queue)
        for _ in range(missing):
            _, at = queue[0]
            held[at] += 1
            heapq.heapreplace(queue, (-weights[at] / (2 * held[at] + 1), at))
    elif missing < 0:
        queue = [(weight / (2 * held[at] - 1), -at) for at, weight in enumerate(weights) if held[at]]
        heapq.heapify(queue)
        for _ in range(-missing):
            _, at = heapq.heappop(queue)
            held[-at] -= 1
            if held[-at]:
                heapq.heappush(queue, (weights[-at] / (2 * held[-at] - 1), at))
    return held


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list], list[float]],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most: int = 3,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """One row per row of `docs`: its id, `size` in words, `source_size`, the source's `target` and `taken`.

    `weigh` gives a weight for each source, listed by code point with null
    last. `taken` is the number of the document's words in the mix, repeats
    counted, at most `most` times its size. Reruns with the same seed agree.
    Null and empty texts have no words and are not taken. Repeated rows are
    documents of their own. An empty table gives an empty result.

    The recipe, one row per source, is made on the driver.
    """
    frames = Frames(docs.sparkSession)
    sized = frames.keep(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    )
    totals = {row.source: row.size for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(totals, key=lambda source: (source is None, source or ""))
    sizes = [totals[source] for source in sources]
    targets = capped_targets(sizes, weigh(sources), most)
    # Small enough for the smallest source to hold several blocks.
    smallest = min((target for target in targets if target > 0), default=0)
    block_words = max(1, min(block_words, int(smallest / BLOCKS_AT_LEAST)))
    blocks = highest_quotients(targets, round(sum(targets) / block_words))
    recipe = docs.sparkSession.createDataFrame(
        [
            (source, size, target, quota, -(-size // shard_words) or 1)
            for source, size, target, quota in zip(sources, sizes, targets, blocks)
        ],
        "of string, source_size long, target double, blocks long, shards long",
    )
    dealt = sized.join(recipe, F.col("source").eqNullSafe(F.col("of"))).select(
        "id",
        "size",
        "of",
        "source_size",
        "target",
        "blocks",
        F.xxhash64(F.lit(seed), "id").alias("draw"),
        F.pmod(F.xxhash64("id", F.lit(seed)), "shards").alias("shard"),
    )
    # A shard holds about `shard_words` words however large its source is. Documents without words need none.
    wordless = dealt.where(F.col("size") == 0)
    dealt = dealt.where(F.col("size") > 0)
    shard = Window.partitionBy("of", "shard")
    laid_out = shard.orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("shard_size")
    blocks_here = F.floor(F.col("blocks") * words / F.col("source_size") + 0.5)
    quota = F.least(blocks_here * F.lit(block_words), words * F.lit(most))
    rounds = F.floor(F.col("quota") / words)
    taken = (
        dealt.withColumn("shard_size", F.sum("size").over(shard))
        .withColumn("begin", F.coalesce(F.sum("size").over(laid_out), F.lit(0)))
        .withColumn("quota", quota)
        .withColumn("last_round", F.greatest(F.lit(0), F.least("size", F.col("quota") - rounds * words - F.col("begin"))))
        .withColumn("taken", (rounds * F.col("size") + F.col("last_round")).cast("long"))
    )
    columns = F.col("id").alias(id_col), "size", "source_size", "target", "taken"
    return taken.select(*columns).unionByName(wordless.withColumn("taken", F.lit(0).cast("long")).select(*columns))


def mixed_documents(docs: DataFrame, weigh: Callable[[list], list[float]], id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each row of `docs` as often as it is taken, to the nearest whole number, all columns kept.

    Rows that repeat an id share what is taken of them.
    """
    times, key = "_times_taken", "_taken_id"
    taken = (
        mix_sources(docs, weigh, id_col, **options)
        .groupBy(F.col(id_col).alias(key))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias(times))
        .where(F.col(times) > 0)
    )
    return (
        docs.join(taken, F.col(id_col).eqNullSafe(F.col(key)))
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*docs.columns)
    )

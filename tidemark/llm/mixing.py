"""Mixing sources to target sizes and dealing the result out to shards.

1. Every source is put in a random order that follows from a hash and cut into blocks of equal size,
   again from its start after its end.
2. The target gives each source a quota of whole blocks.
3. A tree halves the range of shards again and again.  At each node a multivariate
   hypergeometric draw says how many blocks of each source go to the left half, as if all blocks had
   been shuffled together.  A shard finds its own share by walking down from the root; the draws
   depend on the node alone, so no task needs to know the others.
4. A shard draws its blocks from a permutation of the quota.  They are disjoint, and a block that no
   shard draws is not in the mix.  Inside a shard, documents are ordered by another hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.llm.columns import splittable

#: Tables up to this many small rows are sent to all executors; larger ones are shuffled.
MAX_BROADCAST_ROWS = 100_000


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, the excess is shared anew."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def shard_blocks(shard: int, shards: int, blocks: list[int], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first block, number of blocks) of each source for one shard, found by walking down the tree."""
    low, high, first, count = 0, shards, np.zeros(len(blocks), np.int64), np.asarray(blocks, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        wanted = int(count.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(count, wanted, method="marginals")
        if shard < middle:
            high, count = middle, left
        else:
            low, first, count = middle, first + left, count - left
    return first, count


def permuted(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where the given places of 0 to ``n - 1`` go in a permutation that needs no table."""
    step = next(k for k in range(int(n * 0.618) + 1 + seed % 7, 2 * n + 9) if math.gcd(k, n) == 1)
    return (places * step + seed) % n


def _joined(rows: DataFrame, small: DataFrame, n: int, keys: list[str]) -> DataFrame:
    return rows.join(F.broadcast(small) if n <= MAX_BROADCAST_ROWS else splittable(small), keys)


def mix(
    docs: DataFrame,
    targets: DataFrame,
    source: str,
    size: str,
    doc: str,
    seed: int = 0,
    block_size: int = 1 << 16,
    shard_size: int = 1 << 22,
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with ``shard`` and ``shard_order``.

    ``targets`` has a row (source, source_size, target) for each source, which may be null; a source
    that it lacks is left out.  Sizes and targets have the same unit.  Every source comes within
    half a document of its target, no row is taken more than ``ceil(target / source_size)`` times,
    and the same rows give the same mix.  Rows of size null or 0 are taken with their neighbours.
    """
    known = sorted(targets.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    known = [r for r in known if r["source_size"] > 0 and r["target"] > 0]
    spark = docs.sparkSession
    columns = docs.columns
    if not known:
        return docs.limit(0).withColumn("shard", F.lit(0)).withColumn("shard_order", F.lit(0).cast("long"))
    sources = spark.createDataFrame([(i, r["source"], int(r["source_size"]), float(r["target"])) for i, r in enumerate(known)], "number int, name string, whole long, target double")
    blocks = [max(1, math.ceil(r["target"] / block_size)) for r in known]
    shards = max(1, round(sum(r["target"] for r in known) / shard_size))

    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    place = F.xxhash64(F.lit(seed), F.col(doc), F.col(source), F.col(size))
    rows = docs.select(row.alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"), F.col(source).alias("name"), place.alias("place"))
    small_sources = F.broadcast(sources) if len(known) <= MAX_BROADCAST_ROWS else sources
    rows = rows.join(small_sources, rows["name"].eqNullSafe(sources["name"])).drop("name")

    # the running size of each source: a sum inside buckets of the random order, and one over the buckets
    buckets = min(1 << 16, 1 + docs.count() // 2000)
    rows = rows.withColumn("bucket", F.shiftrightunsigned("place", 40) * buckets / (1 << 24)).withColumn("bucket", F.floor("bucket").cast("int"))
    sums = rows.groupBy("number", "bucket").agg(F.sum("size").alias("sum"))
    offsets = sums.select("number", "bucket", (F.sum("sum").over(W.partitionBy("number").orderBy("bucket")) - F.col("sum")).alias("offset"))
    inside = W.partitionBy("number", "bucket").orderBy("place").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = _joined(rows, offsets, buckets * len(known), ["number", "bucket"]).withColumn("middle", F.col("offset") + F.sum("size").over(inside) - F.col("size") / 2)

    turns = F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("whole")).cast("int") - 1)
    again = placed.withColumn("turn", F.explode(turns)).withColumn("at", F.col("turn") * F.col("whole") + F.col("middle"))
    quota = F.get(F.array(*[F.lit(b) for b in blocks]), F.col("number"))
    offered = again.withColumn("block", F.floor(F.col("at") * quota / F.col("target")).cast("int"))

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                first, count = shard_blocks(int(shard), shards, blocks, seed)
                drawn = [permuted(np.arange(a, a + n), quota, seed + i) for i, (a, n, quota) in enumerate(zip(first, count, blocks))]
                yield pd.DataFrame({"shard": int(shard), "number": np.repeat(np.arange(len(blocks)), count), "block": np.concatenate(drawn)})

    dealt = spark.range(shards).mapInPandas(leaves, "shard int, number int, block int")
    order = F.xxhash64(F.lit(seed + 1), F.col("place"), F.col("turn")).alias("shard_order")
    mixed = _joined(offered, dealt, sum(blocks), ["number", "block"])
    return mixed.select(*[F.col("row")[c].alias(c) for c in columns if c not in ("shard", "shard_order")], "shard", order)

"""Near duplicates: groups of texts linked by a weighted Jaccard similarity of their word shingles.

1. Equal texts are one node from the start, however many copies there are.
2. Every node gets a BagMinHash signature, cut into bands.  Nodes that agree in a band share a
   bucket; at a similarity of 0.8 two texts share one with a probability over 0.9999.  Of buckets
   with the same nodes one is enough.
3. A bucket that one task can hold is compared there in full, but for pairs that earlier links
   have joined already.  It gives one link for each node, to the smallest node of its group.
4. In a larger bucket, the node that shares most buckets with others is compared with all the rest:
   in a family of copies that is the common original.  What it links leaves the search; the most
   central of the others comes next, and so on until a round finds no new link.  What the bucket
   still holds in different groups is then compared block by block, so that no pair in a bucket
   stays uncompared unless its texts are in one group already.
5. A comparison is exact: the overlap of both shingle multisets.
6. Links are merged into groups by passing on the smallest label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bag_minhash import bag, counted, shingles, signatures, similarities, similarity
from tidemark.llm.columns import Stored, fingerprint, splittable, text_or_empty
from tidemark.llm.word_hashes import WordHasher, mix, row_slices

BANDS, ROWS = 24, 5
#: About how many bytes of nodes one task compares with each other.
BLOCK_BYTES = 16 << 20
#: What a node takes besides its multiset; it bounds the number of nodes in a block, whose pairs are all looked at.
NODE_BYTES = 1 << 12
_NODE = "struct<a:bigint,b:bigint>"


def _signed(batches: Iterator[pa.RecordBatch], width: int):
    """Successive slices of ``batches`` with each text's shingles (row, hash, weight) and signature."""
    hasher = WordHasher(lower=True)
    for batch in batches:
        for first, n in row_slices(batch["text"]):
            part = batch.slice(first, n)
            counts = counted(*shingles(*hasher.words(part["text"]), width))
            yield part, counts, signatures(n, *counts, BANDS * ROWS)


def _banded(width: int):
    """Arrow function: node and text to node, size in bytes and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (rows, _, weights), signs in _signed(batches, width):
            n = len(part)
            bands = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(n, axis=0)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(31) + signs[:, k::ROWS].astype(np.uint64))
            n_shingles = np.bincount(rows, weights, minlength=n).astype(np.int64)
            empty = n_shingles == 0
            cuts = np.append(0, np.cumsum(np.where(empty, 0, BANDS)))
            keys = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bands[~empty].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(NODE_BYTES + 8 * n_shingles), keys], ["node", "bytes", "bands"])

    return run


def _bags(width: int):
    """Arrow function: node and text to node, signature and shingle multiset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (rows, hashes, weights), signs in _signed(batches, width):
            cuts = np.searchsorted(rows, np.arange(len(part) + 1))
            bags = [bag(hashes[i:j], weights[i:j]).tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
            packed = pa.array([s.tobytes() for s in signs], pa.binary())
            yield pa.RecordBatch.from_arrays([part["node"], packed, pa.array(bags, pa.binary())], ["node", "sign", "bag"])

    return run


def _compared(least: float):
    """Arrow function: pairs of multisets to the pairs that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["left_bag"], batch["right_bag"])
            read = lambda x: np.frombuffer(x.as_buffer(), np.uint64)
            keep = pa.array([similarity(read(a), read(b)) >= least for a, b in pairs], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["left"], batch["right"]], ["left", "right"]).filter(keep)

    return run


def merge_labels(links: DataFrame, stored: Stored) -> DataFrame:
    """``node`` and ``label`` for every end of ``links`` (left, right): the smallest node it is connected with."""
    links = links.filter("left <> right").distinct()
    edges = stored(links.union(links.select("right", "left")).toDF("node", "other").distinct())
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")))
    while True:
        named = splittable(labels).select(F.col("node").alias("other"), F.col("label").alias("theirs"))
        around = edges.join(named, "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        lower = labels.join(around, "node").select("node", F.least("label", "theirs").alias("label"), F.col("label").alias("old"))
        # follow the label's own label, which halves the way in chains
        further = splittable(labels).select(F.col("node").alias("_node"), F.col("label").alias("next"))
        moved = stored(lower.join(further, F.col("label") == F.col("_node"), "left").select("node", F.least("label", "next").alias("label"), "old"))
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels


def _least_agreement(least: float) -> float:
    """The share of equal signature slots below which two texts are taken to be less similar than ``least``.

    It lies five standard deviations down: one similar pair in three million falls below it.
    """
    return least - 5 * (least * (1 - least) / (BANDS * ROWS)) ** 0.5


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many slots each signature of ``left`` agrees with each of ``right``."""
    agree = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(left.T, right.T):
        agree += a[:, None] == b[None, :]
    return agree


def _compared_bucket(least: float):
    """Arrow function: the nodes of a bucket to a link from each node to the smallest one of its group."""

    def run(rows: pa.Table) -> pa.Table:
        node = rows["node"].combine_chunks()
        order = np.lexsort([node.field(k).to_numpy() for k in (1, 0)])
        node, rows = node.take(pa.array(order)), rows.select(["sign", "bag"]).take(pa.array(order))
        signs = np.frombuffer(b"".join(rows["sign"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
        bags = [np.frombuffer(b, np.uint64) for b in rows["bag"].to_pylist()]
        near = _agreement(signs, signs) >= _least_agreement(least) * BANDS * ROWS
        compare, group = similarities(bags), np.arange(len(bags))
        for i in np.argsort(-near.sum(axis=1), kind="stable"):  # the most central node links most others at once
            if (near[i] & (group != group[i])).any():
                joined = np.append(group[near[i] & (compare(bags[i]) >= least)], group[i])
                group[np.isin(group, joined)] = joined.min()
            near[:, i] = False
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"left": node.take(pa.array(linked)), "right": node.take(pa.array(group[linked]))})

    return run


def _compared_blocks(least: float):
    """Arrow function: the nodes of two blocks (or of one) to the similar pairs between them."""

    def run(rows: pa.Table) -> pa.Table:
        signs = np.frombuffer(b"".join(rows["sign"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
        bags = [np.frombuffer(b, np.uint64) for b in rows["bag"].to_pylist()]
        label = rows["label"].combine_chunks()
        a, b = (label.field(k).to_numpy() for k in (0, 1))
        in_first = rows["in_first"].to_numpy()
        left = np.flatnonzero(in_first)
        right = left if in_first.all() else np.flatnonzero(~in_first)
        apart = (a[left][:, None] != a[right][None, :]) | (b[left][:, None] != b[right][None, :])
        near = apart & (_agreement(signs[left], signs[right]) >= _least_agreement(least) * BANDS * ROWS)
        if right is left:
            near = np.triu(near)
        compare = similarities([bags[j] for j in right])
        links = [(left[i], right[j]) for i in np.flatnonzero(near.any(axis=1)) for j in np.flatnonzero(near[i] & (compare(bags[left[i]]) >= least))]
        ends = np.array(links, np.int64).reshape(-1, 2)
        node = rows["node"].combine_chunks()
        return pa.table({"left": node.take(pa.array(ends[:, 0])), "right": node.take(pa.array(ends[:, 1]))})

    return run


def _remaining_links(members: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Similar pairs (left, right) of nodes that share a bucket but are in different groups.

    A large group fills blocks of its own, which are not compared with each other; small groups share blocks.
    """
    of_label = members.groupBy("key", "label").agg(F.sum("bytes").alias("bytes"))
    small = F.col("bytes") < BLOCK_BYTES
    mixed = of_label.groupBy("key").agg(F.count("*").alias("labels"), F.sum(F.when(small, F.col("bytes"))).alias("shared")).filter("labels > 1")
    labels = of_label.join(splittable(mixed), "key").select("key", "label", F.when(~small, F.col("label")).alias("own"), "bytes", "shared")
    parts = lambda size: 1 + F.floor(size / BLOCK_BYTES)
    place = F.when(F.col("own").isNull(), F.pmod(F.xxhash64("label"), parts(F.col("shared")))).otherwise(F.pmod(F.xxhash64("node"), parts(F.col("bytes"))))
    placed = members.select("key", "node", "label").join(splittable(labels), ["key", "label"]).select("key", "node", "label", F.struct("own", place.alias("part")).alias("block"))
    blocks = placed.groupBy("key").agg(F.collect_set("block").alias("blocks"))
    others = F.filter("blocks", lambda o: o["own"].isNull() | ~o["own"].eqNullSafe(F.col("block.own")))
    sent = placed.join(splittable(blocks), "key").select("key", "node", "label", "block", F.explode(others).alias("other"))
    paired = sent.select("key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "node", "label", (F.col("block") <= F.col("other")).alias("in_first"))
    full = paired.join(bags, "node")
    found = full.groupBy("key", "first", "second").applyInArrow(_compared_blocks(least), f"left {_NODE}, right {_NODE}")
    return found.distinct()


def _merged(links: DataFrame, members: DataFrame, stored: Stored) -> DataFrame:
    """``old`` and ``new`` label of every group that ``links`` join with others."""
    names = members.select("node", "label").distinct()
    for end in ("left", "right"):
        links = links.join(names.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end)
    return merge_labels(links.select(F.col("left_label").alias("left"), F.col("right_label").alias("right")), stored).toDF("old", "new")


def _similar(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs (left, right) whose multisets are similar; signatures that differ widely spare the comparison."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = BANDS * ROWS
        margin = _least_agreement(least)
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, slots) for c in ("left_sign", "right_sign"))
            keep = pa.array((a == b).mean(axis=1) >= margin)
            yield pa.RecordBatch.from_arrays([batch["left"], batch["right"]], ["left", "right"]).filter(keep)

    schema = f"left {_NODE}, right {_NODE}"
    side = lambda table, column, name: table.select(F.col("node").alias(name), F.col(column).alias(f"{name}_{column}"))
    signed = pairs.join(side(bags, "sign", "left"), "left").join(side(bags, "sign", "right"), "right")
    near = signed.select("left", "right", "left_sign", "right_sign").mapInArrow(close, schema)
    full = near.join(side(bags, "bag", "left"), "left").join(side(bags, "bag", "right"), "right")
    return full.select("left", "right", "left_bag", "right_bag").mapInArrow(_compared(least), schema)


def _links_of_large(members: DataFrame, bags: DataFrame, least: float, stored: Stored) -> DataFrame:
    """Links (left, right) that join all similar nodes of buckets which no single task can hold."""
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    members = stored(members.join(central, "node").select("key", "node", "bytes", "weight", F.col("node").alias("label"), F.lit(True).alias("open")))
    while True:
        lead = F.max_by(F.struct("node", "label"), F.struct("weight", "node"))
        leads = members.filter("open").groupBy("key").agg(lead.alias("lead")).select("key", F.col("lead.node").alias("left"), F.col("lead.label").alias("lead_label"))
        met = stored(members.join(splittable(leads), "key", "left"))  # a bucket without open nodes has no lead
        pairs = met.filter("label <> lead_label").select("left", F.col("node").alias("right")).distinct()
        links = stored(_similar(pairs, bags, least))
        if links.isEmpty():
            break
        merged = _merged(links, members, stored)
        own, leading = merged.toDF("label", "new"), merged.toDF("lead_label", "new_lead")
        renamed = met.join(splittable(own), "label", "left").join(splittable(leading), "lead_label", "left").select(
            "key", "node", "bytes", "weight", "open", F.coalesce("new", "label").alias("label"), F.coalesce("new_lead", "lead_label").alias("lead_label")
        )
        still_open = F.col("open") & ~F.col("label").eqNullSafe(F.col("lead_label"))
        members = stored.replace(renamed.select("key", "node", "bytes", "weight", "label", still_open.alias("open")))
    found = members.select(F.col("node").alias("left"), F.col("label").alias("right")).distinct()
    return found.union(_remaining_links(members, bags, least))


def near_duplicate_groups(docs: DataFrame, doc: str = "doc_id", text: str = "text", width: int = 5, least: float = 0.8) -> DataFrame:
    """``doc``, ``group_id``, ``group_key`` and ``text_key`` for every row of ``docs``.

    ``group_key`` tells groups apart by their texts; a text without a near copy is its own group.
    ``group_id`` is the smallest id in the group, for display: ids can be null or stand for
    several texts, so different groups can have the same one.
    Words are compared without regard to ASCII case.  Null and empty texts are equal to each
    other.  A text shorter than ``width`` words is one shingle.
    """
    stored, grouping, search = (Stored(docs.sparkSession, "near-duplicates") for _ in range(3))
    body = text_or_empty(text)
    rows = docs.select(F.col(doc).alias("doc"), fingerprint(body).alias("node"), body.alias("text"))
    first = stored(rows.groupBy("node").agg(F.min("doc").alias("doc")))

    banded = rows.select("node", "text").mapInArrow(_banded(width), f"node {_NODE}, bytes bigint, bands array<bigint>")
    nodes = grouping(banded.groupBy("node").agg(F.first("bytes").alias("bytes"), F.first("bands").alias("bands")))
    spread = nodes.select("node", "bytes", F.explode("bands").alias("key"))
    buckets = spread.groupBy("key").agg(F.count("*").alias("size"), F.sum("bytes").alias("all_bytes"), F.bit_xor("node.a").alias("nodes")).filter("size > 1")
    distinct = buckets.groupBy("size", "all_bytes", "nodes").agg(F.min("key").alias("key")).select("key", "size", "all_bytes")
    members = grouping.replace(spread.join(splittable(distinct), "key").select("key", "node", "bytes", "size", "all_bytes"))

    one = members.select("node").distinct().join(first, "node").select(F.col("node").alias("_node"), F.col("doc").alias("_doc"))
    texts = rows.join(one, (F.col("node") == F.col("_node")) & F.col("doc").eqNullSafe(F.col("_doc")), "left_semi")
    signed = texts.select("node", "text").mapInArrow(_bags(width), f"node {_NODE}, sign binary, bag binary")
    bags = grouping(signed.groupBy("node").agg(F.first("sign").alias("sign"), F.first("bag").alias("bag")))

    fits = F.col("all_bytes") <= BLOCK_BYTES
    full = members.filter(fits).select("key", "node").join(bags, "node")
    links = full.groupBy("key").applyInArrow(_compared_bucket(least), f"left {_NODE}, right {_NODE}")
    large = members.filter(~fits)
    if not large.isEmpty():
        links = links.union(_links_of_large(large, bags, least, search))
    labels = merge_labels(grouping.replace(links.distinct()), grouping)
    ids = stored.replace(first.join(labels, "node", "left").select("node", "doc", F.coalesce("label", "node").alias("label")))
    grouping.clear()
    search.clear()
    lowest = ids.groupBy("label").agg(F.min("doc").alias("group_id"))
    grouped = ids.join(splittable(lowest), "label").select("node", "group_id", F.col("label").alias("group_key"))
    return rows.select("doc", "node").join(splittable(grouped), "node").select(F.col("doc").alias(doc), "group_id", "group_key", F.col("node").alias("text_key"))


def drop_near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group: that with the smallest id, and of equal ids the smallest text key.

    Of rows that are equal in id and text, one stays.
    """
    found = near_duplicate_groups(docs, doc, text)
    kept = found.groupBy("group_key").agg(F.min(F.struct(F.col(doc).alias("doc"), F.col("text_key"))).alias("kept"))
    chosen = splittable(kept).select(F.col("kept.doc").alias("kept_doc"), F.col("kept.text_key").alias("kept_key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc).alias("row_doc"), fingerprint(text_or_empty(text)).alias("row_key"))
    joined = rows.join(chosen, F.col("row_doc").eqNullSafe(F.col("kept_doc")) & (F.col("row_key") == F.col("kept_key")), "left_semi")
    return joined.groupBy("row_doc", "row_key").agg(F.first("row").alias("row")).select("row.*")

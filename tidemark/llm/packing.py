"""Packing texts into training sequences of several permitted lengths.

Pieces are placed from the longest down.  A piece goes into the open sequence that it fills best.
Where none has room, a new one is opened with the permitted length that costs least for each
token it can be expected to hold: the pieces still to come are counted by length, and every permitted length
is tried against what would fit next to the piece.  In the end every sequence shrinks to the
shortest permitted length that holds its contents.

Texts longer than the longest sequence are cut into pieces.  The pieces are spread over groups of
about equal total length by hash, and each group is packed by itself, so no task grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import WORD, fingerprint, text_or_empty, word_count

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: What a sequence costs beyond its tokens, in tokens.
OVERHEAD = 16


def _holds(room: int, lengths: list[int], counts: dict[int, int]) -> int:
    """How much of ``room`` the longest fitting pieces among those left would fill."""
    filled, upto = 0, len(lengths)
    while upto and room - filled >= lengths[0]:
        upto = bisect_left(lengths, room - filled + 1, 0, upto)
        if not upto:
            break
        size = lengths[upto - 1]
        filled += size * min(counts[size], (room - filled) // size)
        upto -= 1
    return filled


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence of each piece, length of each sequence); no piece may exceed the longest length."""
    lengths = tuple(sorted(lengths))
    fits = lambda n: lengths[bisect_left(lengths, n)]
    values, numbers = np.unique(sizes, return_counts=True)
    left, counts = values.tolist(), dict(zip(values.tolist(), numbers.tolist()))
    room: list[int] = []  # distinct free spaces, ascending
    open_: dict[int, list[int]] = {}
    used: list[int] = []
    where = np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable"):
        size = int(sizes[piece])
        counts[size] -= 1
        if not counts[size]:
            left.pop()
        at = bisect_left(room, size)
        if at < len(room):
            free = room[at]
            sequence = open_[free].pop()
            if not open_[free]:
                room.pop(at)
        else:

            def cost(length: int) -> tuple[float, int]:
                content = size + _holds(length - size, left, counts)
                return (fits(content) + OVERHEAD) / max(1, content), length

            free = min(cost(n) for n in lengths if n >= size)[1]
            sequence = len(used)
            used.append(0)
        where[piece] = sequence
        used[sequence] += size
        free -= size
        if free:
            if not open_.get(free):
                insort(room, free)
            open_.setdefault(free, []).append(sequence)
    return where, np.array([fits(u) for u in used], np.int64)


def pack_sequences(
    docs: DataFrame, size: str, doc: str = "doc_id", lengths: tuple[int, ...] = LENGTHS, group_size: int = 1 << 22
) -> DataFrame:
    """One row for each training sequence.

    ``sequence_id`` (group and number), ``capacity``, ``filled`` and ``pieces``: the parts of documents,
    in order, as (doc_id, first, n), counted in the unit of ``size``.  Every part of every row of
    ``docs`` is in exactly one sequence.  Rows of size null or 0 have nothing to pack.
    """
    longest = max(lengths)
    rows = docs.select(F.col(doc).alias("doc_id"), F.col(size).cast("long").alias("size")).filter("size > 0").checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = max(1, -(-total // group_size))
    firsts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long"))
    pieces = rows.select("doc_id", "size", F.explode(firsts).alias("first")).select(
        "doc_id", "first", F.least(F.col("size") - F.col("first"), F.lit(longest)).alias("n"), F.pmod(F.xxhash64("doc_id", "first", "size"), F.lit(groups)).alias("part")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("first", "ascending"), ("n", "ascending")]).combine_chunks()
        sizes = table["n"].to_numpy()
        where, capacity = pack(sizes, lengths)
        order = np.argsort(where, kind="stable")
        cuts = pa.array(np.searchsorted(where[order], np.arange(len(capacity) + 1)), pa.int32())
        parts = table.select(["doc_id", "first", "n"]).take(pa.array(order)).to_struct_array().combine_chunks()
        names = pa.array([f"{table['part'][0].as_py()}-{i}" for i in range(len(capacity))], pa.string())
        filled = pa.array(np.bincount(where, sizes, minlength=len(capacity)).astype(np.int64))
        return pa.table([names, pa.array(capacity), filled, pa.ListArray.from_arrays(cuts, parts)], ["sequence_id", "capacity", "filled", "pieces"])

    return pieces.groupBy("part").applyInArrow(run, f"sequence_id string, capacity bigint, filled bigint, pieces array<struct<doc_id:{kind},first:bigint,n:bigint>>")


def pack_texts(docs: DataFrame, doc: str = "doc_id", text: str = "text", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Like :func:`pack_sequences`, in words, with the text of every piece: ``pieces`` holds (doc_id, first, n, text).

    The pieces of a document, put together, are its text as it was, white space included.  Texts
    are told apart by id and content, so null and shared ids do no harm.
    """
    body, longest = text_or_empty(text), F.lit(max(lengths)).cast("long")
    key = F.to_json(F.struct(F.col(doc).cast("string").alias("id"), fingerprint(body).alias("text")))
    rows = docs.select(key.alias("key"), F.col(doc).alias("doc_id"), body.alias("text"), word_count(body).alias("size")).filter("size > 0")
    packed = pack_sequences(rows, "size", "key", lengths).checkpoint()

    blank = r"[\x20\x09-\x0D]"
    words = F.regexp_extract_all("text", F.lit(f"(?:^{blank}+)?{WORD}{blank}*"), F.lit(0))
    split = rows.dropDuplicates(["key"]).select("key", "doc_id", "size", F.explode(F.array(words)).alias("words"))
    part = lambda first: F.struct(first.alias("first"), F.array_join(F.slice("words", first.cast("int") + 1, longest.cast("int")), "").alias("text"))
    firsts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, longest)
    texts = split.select("key", "doc_id", F.explode(F.transform(firsts, part)).alias("part")).select("key", "doc_id", "part.*")

    placed = packed.select("sequence_id", "capacity", "filled", F.posexplode("pieces").alias("at", "piece")).select(
        "sequence_id", "capacity", "filled", "at", F.col("piece.doc_id").alias("key"), "piece.first", "piece.n"
    )
    whole = placed.join(texts, ["key", "first"]).groupBy("sequence_id", "capacity", "filled")
    pieces = F.array_sort(F.collect_list(F.struct("at", "doc_id", "first", "n", "text")), lambda a, b: a["at"] - b["at"])
    return whole.agg(pieces.alias("pieces")).withColumn("pieces", F.transform("pieces", lambda p: p.dropFields("at")))

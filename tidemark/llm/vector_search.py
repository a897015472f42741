"""Exact top-k search by inner product over vectors in columnar layout, with branch and bound.

Candidates are laid out dimension by dimension.  For a block of queries the products are added up
over one block of dimensions at a time.  What the remaining dimensions can still add is at
most the product of both remaining lengths (Cauchy-Schwarz); candidates that cannot reach any
query's k-th best score so far are dropped and the others moved together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

_DIMENSIONS = 16
_CANDIDATES = 4096
_QUERIES = 256


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """The length of each row's part from each block of dimensions on, and 0 at the end."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], _DIMENSIONS), axis=1)
    return np.sqrt(np.append(squares[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))


class TopK:
    """The best ``k`` candidates of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.best = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.rest = _remaining(vectors)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for low in range(0, len(self.ids), _QUERIES):
            self._add(slice(low, low + _QUERIES), ids, vectors)

    def _add(self, part: slice, ids: np.ndarray, vectors: np.ndarray) -> None:
        columns, rest, queries = np.ascontiguousarray(vectors.T), _remaining(vectors), self.vectors[part]
        sums = np.zeros((len(queries), len(ids)))
        least = self.scores[part, -1][:, None]
        for block, at in enumerate(range(0, columns.shape[0], _DIMENSIONS)):
            sums += queries[:, at : at + _DIMENSIONS] @ columns[at : at + _DIMENSIONS]
            bound = sums + self.rest[part, block + 1][:, None] * rest[:, block + 1]
            alive = (bound * (1 + 1e-12 * np.sign(bound)) + 1e-6 >= least).any(axis=0)
            if alive.mean() < 0.7:
                columns, rest, sums, ids = columns[:, alive], rest[alive], sums[:, alive], ids[alive]
            if not len(ids):
                return
        sums[self.ids[part][:, None] == ids] = -np.inf
        row, column = np.nonzero(sums >= np.maximum(least, -1e300))
        row = np.concatenate([row, np.repeat(np.arange(len(queries)), self.k)])
        score = np.concatenate([sums[row[: len(column)], column], self.scores[part].ravel()])
        found = np.concatenate([ids[column], self.best[part].ravel()])
        order = np.lexsort((found, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = order[rank < self.k]
        self.scores[part], self.best[part] = score[top].reshape(-1, self.k), found[top].reshape(-1, self.k)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, length)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 8192) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both tables have ``vec_id bigint`` and ``vector array<double>`` of whole numbers; scores are exact
    below 2^53.  Rows with a null id or a null, empty or incomplete vector take no part, and
    vectors are compared only with those of their length.  A query is no candidate of its own; a
    repeated query row is answered once, a repeated candidate may be found repeatedly.

    Queries are taken in blocks of at most ``block`` rows, each in one pass over the candidates,
    so neither the driver nor a task holds more of them.
    """
    usable = lambda t: t.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() * 5 // (block * 4)))))).checkpoint()
    parts = asked.select("length", "part").distinct().collect()

    def search(length: int, part: int) -> DataFrame:
        own = asked.filter((F.col("length") == length) & (F.col("part") == part)).select("vec_id", "vector").toArrow().combine_chunks()
        ids, matrix = own["vec_id"].to_numpy(), _matrix(own["vector"].combine_chunks(), length)
        shared = vectors.sparkSession.sparkContext.broadcast((ids, matrix))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = TopK(*shared.value, k)
            for batch in batches:
                for at in range(0, batch.num_rows, _CANDIDATES):
                    some = batch.slice(at, _CANDIDATES)
                    best.add(some["vec_id"].to_numpy(), _matrix(some["vector"], length))
            row, column = np.nonzero(np.isfinite(best.scores))
            found = [pa.array(best.ids[row]), pa.array(best.best[row, column]), pa.array(best.scores[row, column].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(found, ["query_id", "vec_id", "score"])

        return usable(vectors).filter(F.size("vector") == length).select("vec_id", "vector").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")

    none = vectors.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    found = reduce(DataFrame.union, [search(p["length"], p["part"]) for p in parts], none)
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

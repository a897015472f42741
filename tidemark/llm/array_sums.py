"""Sums of large arrays that many tasks compute, without gathering them in one place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCKS = 64


def sum_over_tasks(rows: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """Add up the arrays of ``length`` numbers that ``compute`` returns for each partition.

    Every array is cut into blocks; the tasks that add them up hold one sum for each of their
    blocks, whatever the number of partitions.
    """
    size = -(-length // _BLOCKS)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.asarray(compute(batches), np.float64)
        parts = [own[k * size : (k + 1) * size].tobytes() for k in range(_BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                values = np.frombuffer(data.as_buffer(), np.float64)
                sums[block] = sums[block] + values if block in sums else values.copy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["block", "data"]
        )

    schema = "block int, data binary"
    summed = rows.mapInArrow(emit, schema).repartition(F.col("block")).mapInArrow(add, schema).collect()
    total = np.zeros(length)
    for row in summed:
        total[row["block"] * size : row["block"] * size + len(row["data"]) // 8] = np.frombuffer(row["data"], np.float64)
    return total

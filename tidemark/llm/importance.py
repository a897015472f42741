"""Importance resampling: draw the documents whose word sequences look most like a target collection.

Runs of one to three words are hashed into buckets.  A bucket's gain is the log of how much more
often the target collection uses it than the documents do; the gains of a document's runs add up to
its weight.  Random noise that depends on nothing but the document's id turns the highest scores
into a random draw without replacement, in which a weight counts as a log probability.

A batch of texts is joined into one string, so that one pass of a regular expression finds all of its
words.  The offsets of the documents in that string tell which runs reach over the end of a document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.array_sums import sum_over_tasks
from tidemark.llm.columns import Stored
from tidemark.llm.totals import totals_before
from tidemark.llm.word_hashes import row_slices

BUCKETS = 10_000
_LONGEST = 3
#: ASCII letters and digits, and all bytes of characters outside ASCII.  Texts are lower-cased before.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")
_CHUNK = 1 << 22


def _chunks(joined: bytes) -> Iterator[tuple[int, int]]:
    """Where to cut a string into pieces of about ``_CHUNK`` bytes without cutting a word."""
    at = 0
    while at < len(joined):
        cut = _BREAK.search(joined, at + _CHUNK)
        stop = cut.start() if cut else len(joined)
        yield at, stop
        at = stop


def word_runs(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number of every word, text number and bucket of every run) of successive pieces of the texts.

    A run that starts in one piece and ends in the next counts there, so long texts lose none.
    """
    texts = [text or b"" for text in texts]
    joined = b"\n".join(texts).lower()  # changes A to Z only
    offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
    words, owners = [], np.empty(0, np.int64)
    for at, stop in _chunks(joined):
        known = len(words)
        found = list(_WORD.finditer(joined, at, stop))
        words += [match[0] for match in found]
        starts = np.fromiter((match.start() for match in found), np.int64, len(found))
        new = np.searchsorted(offsets, starts, "right") - 1
        owners = np.concatenate([owners, new])
        later = [b" " + word for word in words]
        sums, runs, buckets = list(map(crc32, words)), [], []
        for more in range(_LONGEST):
            if more:  # the checksum of a longer run continues that of the shorter one
                sums = list(map(crc32, later[more:], sums))
            fresh = slice(max(known - more, 0), None)
            first, last = owners[: len(sums)][fresh], owners[more:][fresh]
            inside = first == last
            runs.append(first[inside])
            buckets.append(np.array(sums[fresh], np.int64)[inside] % BUCKETS)
        yield new, np.concatenate(runs), np.concatenate(buckets)
        words, owners = words[1 - _LONGEST :], owners[1 - _LONGEST :]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes | None]]]:
    for first, n in row_slices(texts, _CHUNK):
        yield first, n, texts.slice(first, n).cast(pa.large_binary()).to_pylist()


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for _, _, texts in _slices(batch.column(0)):
                for _, _, buckets in word_runs(texts):
                    total += np.bincount(buckets, minlength=BUCKETS)
        return total

    return sum_over_tasks(docs.select(F.col(text).cast("string")), count, BUCKETS)


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents."""
    in_docs, in_target = float(docs.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    ratios = ((t + 1) * in_docs / ((s + 1) * in_target) for s, t in zip(docs.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``n_words``, ``n_features`` (runs of one to three words) and ``weight`` of every document.

    A null or empty text has no words and weighs nothing.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(len(batch), np.int64) for _ in range(3))
            for first, n, texts in _slices(batch.column(1)):
                rows = slice(first, first + n)
                for owners, runs, buckets in word_runs(texts):
                    words[rows] += np.bincount(owners, minlength=n)
                    features[rows] += np.bincount(runs, minlength=n)
                    weights[rows] += np.bincount(runs, gains[buckets], n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weights))], [doc, "n_words", "n_features", "weight"])

    rows = docs.select(doc, F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{doc}` {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(
    docs: DataFrame,
    target: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target``.

    Returns ``doc``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document;
    ``rank`` counts the drawn ones from the highest score and is null for all others.  Of equal
    scores the smaller id leads.  Rows with a null id share the noise of an empty id.  Repeated
    rows are drawn one by one.
    """
    stored = Stored(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(docs, gains, doc, text).withColumn("score", F.col("weight") + noise))

    eligible = F.col("n_words") >= min_words
    order = [eligible.desc(), F.col("score").desc(), F.col(doc).asc()]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    # the upper bits of a place are the partition, the lower ones the row in it
    parts = placed.select("*", F.shiftright("place", 33).alias("part"), (F.col("place").bitwiseAND((1 << 33) - 1) + 1).alias("row"))
    ranked = parts.join(F.broadcast(totals_before(parts, "part", F.lit(1))), "part").withColumn("rank", F.col("before") + F.col("row"))
    drawn = percent * placed.filter(eligible).count() // 100
    return ranked.select(doc, "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))

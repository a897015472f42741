"""Token ids of documents in ORC files, in the order of the documents.

A file holds successive documents.  ORC packs their ids by run-length encoding, keeps the least and
greatest document id of every stripe and row group, and a Bloom filter of them, so a reader skips what it
does not want.  Stripes can be read in parallel.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.totals import totals_before
from tidemark.llm.word_hashes import row_slices

#: The most words whose ids a Python worker remembers, about 160 MB.
_REMEMBERED = 1 << 20
_TOGETHER = 16
_SLICE = 1 << 20
#: A single mark that ends a word.  Set apart, it leaves fewer different words.
_END_OF_WORD = re.compile(rb"([.,;:!?])\s(?<=[0-9A-Za-z]..)")
#: Several marks at the end of a word are looked at when the word is new.
_MARKS = b".,;:!?*#$%&"


class KnownWords(dict[bytes, bytes]):
    """The ids of words.  A new word gives an empty place in ``new``, to be filled before it is read."""

    def __init__(self):
        self.new: dict[bytes, bytearray] = {}

    def __missing__(self, word: bytes) -> bytearray:
        return self.new.setdefault(word, bytearray())


class TextEncoder:
    """Encodes UTF-8 texts as the little-endian 32-bit ids of a tokenizer.

    With ``separate_words`` a text's ids are those of its words one after the other, so each word is
    encoded once and remembered.  That holds for tokenizers that drop white space, part letters from
    punctuation and take a run of small letters as one word; not for those that keep blanks in their tokens.
    Only ASCII white space counts as a boundary there.
    """

    def __init__(self, definition: str, separate_words: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.separate_words = separate_words
        self.known = KnownWords()

    def _ids(self, text: str) -> tuple[bytes, list[tuple[int, int]]]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return struct.pack(f"<{len(found.ids)}I", *found.ids), found.offsets

    def _learn(self, words: set[bytes]) -> None:
        """Give plain words straight to the model, and encode several others in one string.

        The offsets of the tokens tell which of them a token belongs to.
        """
        plain = {word for word in words if word.isalpha() and word.islower()}
        tokenize = self.tokenizer.model.tokenize
        for word in plain:
            tokens = tokenize(word.decode())
            self.known[word] = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        for group in batched(words - plain, _TOGETHER):
            texts = [word.decode() for word in group]
            ids, offsets = self._ids(" ".join(texts))
            firsts, start, cut = [first for first, _ in offsets], 0, 0
            for word, text in zip(group, texts):
                start += len(text) + 1
                end = bisect_left(firsts, start, cut)
                self.known[word], cut = ids[4 * cut : 4 * end], end

    def _fill(self) -> None:
        """Learn the new words.  Marks behind a letter or digit are words of their own."""
        new, self.known.new = self.known.new, {}
        stems = {word: word.rstrip(_MARKS) for word in new if word[-1] in _MARKS}
        parts = {word: (stem, word[len(stem) :]) for word, stem in stems.items() if stem[-1:].isalnum()}
        self._learn({part for both in parts.values() for part in both if part not in self.known} | (new.keys() - parts.keys()))
        for word, (stem, marks) in parts.items():
            self.known[word] = self.known[stem] + self.known[marks]
        for word, place in new.items():
            place += self.known[word]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self.separate_words:
            return [self._ids(text.decode())[0] for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        found = [list(map(self.known.__getitem__, _END_OF_WORD.sub(rb" \1 ", text).split())) for text in texts]
        self._fill()
        return [b"".join(ids) for ids in found]


@lru_cache(maxsize=1)
def _encoder(definition: str, separate_words: bool) -> TextEncoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return TextEncoder(definition, separate_words)


def write_token_files(
    docs: DataFrame, path: str, definition: str, end_id: int, separate_words: bool = False, doc: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text with the tokenizer that ``definition`` (its JSON) describes, and write the ids to ``path``.

    Documents come in ascending order of ``doc``, nulls first; rows that share an id are ordered
    by a hash of their text.  ``end_id`` ends every document.  A null or empty text has no other id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(shared.value, separate_words), 0
        for batch in batches:
            for first, n in row_slices(batch["text"], _SLICE):
                part = batch.slice(first, n)
                ids = [found + end for found in encoder(part["text"].cast(pa.large_binary()).to_pylist())]
                sizes = np.array([len(found) // 4 for found in ids], np.int64)
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                columns = [part["doc_id"], pa.array(written + ends - sizes), pa.array(sizes), pa.ListArray.from_arrays(offsets, values)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "n_tokens", "ids"])
                written += int(ends[-1])

    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, f"doc_id {kind}, first bigint, n_tokens bigint, ids array<int>")
    files = encoded.withColumn("part", F.spark_partition_id()).write
    files.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    A filter on ``doc_id`` reaches the files and skips the stripes and row groups without it.
    """
    rows = spark.read.orc(path)
    before = totals_before(rows, "part", F.col("n_tokens"))
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksum(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    kept = [c for c in rows.columns if c != ids]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[ids]
            data = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4").view(np.uint8)
            ends = 4 * lists.offsets.to_numpy().astype(np.int64)
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), sums], [*kept, "ids_crc32"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(check, f"{schema}, ids_crc32 bigint")

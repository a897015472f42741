"""Scores of texts by masked pseudo-likelihood: how well each word fits the words around it.

A small network sees the words on both sides of a position, but not the word itself, and gives
a probability for every class of words; within its class, a word is as likely as it is frequent.
The sum of the logarithms over all positions scores the text.

* Words: all words of the corpus are counted.  The most frequent hash slots are classes of their own,
  the others share the remaining classes.  Words of at least one in 2^18 positions, so at most 2^18
  words, are known to every task; the counts of the others are joined, and none of those is a hot key.
* Network: position-dependent embeddings of the neighbours are added up and passed through
  tanh.  A class is predicted in two steps of 64 choices, each a softmax, so the
  probabilities of all classes add up to one.
* Training: every partition of the corpus trains on masked positions of all its texts, starting
  from the common weights; the results are averaged by the number of positions.  This repeats
  ``rounds`` times, each with other positions, until every position was predicted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.array_sums import sum_over_tasks
from tidemark.llm.word_hashes import WordHasher, row_slices

_SLOTS = 1 << 16
_SIDE = 64
_CLASSES = _SIDE * _SIDE
_OFFSETS = (-2, -1, 1, 2)
_WIDTH = 16
_BATCH = 8192
_FREQUENT = 1 << 18


def _words(hasher: WordHasher, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each word, hash of each word) for slices of bounded size."""
    for first, n in row_slices(column):
        yield first, n, *hasher.words(column.slice(first, n))


def word_counts(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``): how often each word of the column ``text`` occurs; ``word`` is its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for *_, hashes in _words(hasher, batch["text"]):
                words, n = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The words of a corpus: ``counts`` of all, and what every task needs to know."""

    counts: DataFrame
    classes: np.ndarray  #: class of each hash slot
    class_logs: np.ndarray  #: logarithm of each class's number of occurrences
    frequent: np.ndarray  #: hashes of the frequent words, ascending
    frequent_logs: np.ndarray  #: logarithms of their numbers of occurrences

    @classmethod
    def of(cls, texts: DataFrame) -> Vocabulary:
        counts = word_counts(texts).checkpoint()
        slot = F.shiftrightunsigned("word", 48).alias("slot")
        found = counts.groupBy(slot).agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros(_SLOTS)
        totals[found["slot"].to_numpy()] = found["n"].to_numpy()
        classes = _CLASSES - _SIDE + np.arange(_SLOTS) % _SIDE
        largest = np.lexsort((np.arange(_SLOTS), -totals))[: _CLASSES - _SIDE]
        classes[largest] = np.arange(len(largest))
        frequent = counts.filter(F.col("n") * _FREQUENT >= float(totals.sum())).toArrow().sort_by("word")
        return cls(
            counts,
            classes.astype(np.int32),
            np.log(np.maximum(np.bincount(classes, totals, minlength=_CLASSES), 1)),
            frequent["word"].to_numpy(),
            np.log(frequent["n"].to_numpy()),
        )


def _classes_of(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return classes[(hashes >> np.uint64(48)).astype(np.int64)]


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``total`` that ``at`` names."""
    width = total.shape[1]
    places = (at[:, None] * width + np.arange(width)).ravel()
    total += np.bincount(places, rows.ravel(), minlength=total.size).reshape(total.shape)


@dataclass
class Network:
    """The weights, as views of one flat array."""

    flat: np.ndarray

    SHAPES = {
        "embed": (len(_OFFSETS), _CLASSES + 1, _WIDTH),
        "hidden": (_WIDTH,),
        "major": (_WIDTH, _SIDE),
        "major_bias": (_SIDE,),
        "chosen": (_SIDE, _WIDTH),
        "minor": (_WIDTH, _SIDE),
        "minor_bias": (_SIDE, _SIDE),
    }
    LENGTH = sum(int(np.prod(s)) for s in SHAPES.values())

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        return cls(np.random.default_rng(seed).normal(0, 0.1, cls.LENGTH).astype(np.float32))

    def __getattr__(self, name: str) -> np.ndarray:
        at = 0
        for key, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            if key == name:
                return self.flat[at : at + size].reshape(shape)
            at += size
        raise AttributeError(name)

    def forward(self, context: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, tuple]:
        """log P(target | context) for each position, and what the gradient needs."""
        total = self.hidden + sum(self.embed[k][context[:, k]] for k in range(len(_OFFSETS)))
        major, minor = target // _SIDE, target % _SIDE
        first, second = np.tanh(total), np.tanh(total + self.chosen[major])
        at = np.arange(len(target))
        logs = np.zeros(len(target), np.float32)
        shares = []
        for logits, choice in ((first @ self.major + self.major_bias, major), (second @ self.minor + self.minor_bias[major], minor)):
            logits -= logits.max(axis=1, keepdims=True)
            picked = logits[at, choice]
            np.exp(logits, out=logits)
            norm = logits.sum(axis=1)
            logs += picked - np.log(norm)
            shares.append(logits / norm[:, None])
        return logs, (first, second, major, minor, *shares)

    def gradient(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Gradient of the mean negative log-probability."""
        _, (first, second, major, minor, p_major, p_minor) = self.forward(context, target)
        n, at = len(target), np.arange(len(target))
        p_major[at, major] -= 1
        p_minor[at, minor] -= 1
        p_major /= n
        p_minor /= n
        slope = Network(np.zeros(self.LENGTH, np.float32))
        slope.major[:] = first.T @ p_major
        slope.major_bias[:] = p_major.sum(axis=0)
        slope.minor[:] = second.T @ p_minor
        _add_rows(slope.minor_bias, major, p_minor)
        from_minor = (p_minor @ self.minor.T) * (1 - second**2)
        _add_rows(slope.chosen, major, from_minor)
        total = (p_major @ self.major.T) * (1 - first**2) + from_minor
        slope.hidden[:] = total.sum(axis=0)
        for k in range(len(_OFFSETS)):
            _add_rows(slope.embed[k], context[:, k], total)
        return slope.flat


def _positions(n: int, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The classes of the neighbours of every word; beyond the ends of a text stands a filler."""
    reach = max(_OFFSETS)
    place = np.arange(len(rows)) + reach * (rows + 1)
    padded = np.full(len(rows) + reach * (n + 1), _CLASSES, np.int32)
    padded[place] = classes
    return np.stack([padded[place + o] for o in _OFFSETS], axis=1)


def train(texts: DataFrame, classes: np.ndarray, rounds: int = 2, every: int = 2, rate: float = 0.1) -> Network:
    """Train on the column ``text``; each round predicts one in ``every`` positions, the next round the next ones."""
    network = Network.fresh()
    for turn in range(rounds):
        start = network.flat

        def fit(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> np.ndarray:
            hasher, own, squares, seen = WordHasher(lower=True), Network(start.copy()), np.full(Network.LENGTH, 1e-6, np.float32), 0
            held: list[tuple[np.ndarray, np.ndarray]] = []

            def step() -> None:
                context, target = (np.concatenate(x) for x in zip(*held))
                held.clear()
                for at in range(0, len(target), _BATCH):
                    slope = own.gradient(context[at : at + _BATCH], target[at : at + _BATCH])
                    squares[:] += slope**2
                    own.flat -= rate * slope / np.sqrt(squares)

            for batch in batches:
                for _, n, rows, hashes in _words(hasher, batch["text"]):
                    target = _classes_of(hashes, classes)
                    masked = slice(turn % every, None, every)
                    held.append((_positions(n, rows, target)[masked], target[masked]))
                    seen += len(held[-1][1])
                    if sum(len(t) for _, t in held) >= _BATCH:
                        step()
            if sum(len(t) for _, t in held):
                step()
            return np.append(own.flat.astype(np.float64) * seen, seen)

        total = sum_over_tasks(texts, fit, Network.LENGTH + 1)
        if total[-1]:
            network = Network((total[:-1] / total[-1]).astype(np.float32))
    return network


def score_texts(docs: DataFrame, words: Vocabulary, network: Network, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``n_tokens``, ``log_likelihood`` (the sum over all words) and ``mean_log_likelihood``.

    A text without a word has the sum 0 and no mean.  A word that the vocabulary lacks counts as seen once.
    Ids may be null or repeat.
    """
    classes, class_logs, frequent, frequent_logs = words.classes, words.class_logs, words.frequent, words.frequent_logs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for first, n, rows, hashes in _words(hasher, batch["text"]):
                target, signed = _classes_of(hashes, classes), hashes.view(np.int64)
                context = _positions(n, rows, target)
                logs = [network.forward(context[a : a + _BATCH], target[a : a + _BATCH])[0] for a in range(0, len(target), _BATCH)]
                total = np.concatenate([np.empty(0), *logs]) - class_logs[target]
                known = np.zeros(len(target), bool)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, signed), len(frequent) - 1)
                    known = frequent[at] == signed
                    total[known] += frequent_logs[at[known]]
                ends = np.append(0, np.cumsum(np.bincount(rows[~known], minlength=n)))
                rare = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(signed[~known]))
                columns = [pa.array(np.bincount(rows, minlength=n)), pa.array(np.bincount(rows, total, minlength=n).astype(np.float64)), rare.cast(pa.list_(pa.int64()))]
                part = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([part["row"], part["id"], *columns], ["row", "id", "n_tokens", "known", "rare"])

    given = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc).alias("id"), F.col(text).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    scored = given.mapInArrow(run, f"row bigint, id {kind}, n_tokens bigint, known double, rare array<bigint>").checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.counts.filter("n > 1"), "word")
    joined = scored.drop("rare").join(rare.groupBy("row").agg(F.sum(F.log("n")).alias("joined")), "row", "left")
    total = F.col("known") + F.coalesce("joined", F.lit(0.0))
    mean = F.when(F.col("n_tokens") > 0, total / F.col("n_tokens"))
    return joined.select(F.col("id").alias(doc), "n_tokens", total.alias("log_likelihood"), mean.alias("mean_log_likelihood"))


def pseudo_likelihood(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on ``docs`` and score every row of it."""
    texts = docs.select(F.col(text).alias("text"))
    words = Vocabulary.of(texts)
    return score_texts(docs, words, train(texts, words.classes), doc, text)

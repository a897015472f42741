"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Labelled negatives are never used: unlabelled text holds toxic documents too, in the share
``prior``.  The classifier minimises the non-negative positive-unlabelled risk

    prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

so that the toxic part hidden in the unlabelled texts is subtracted, and the subtraction
cannot drive the risk of the negatives below zero, which would be overfitting.

Features are words and word beginnings, hashed, counted once per text.  Those that are
clearly more frequent in one of the two samples enter a logistic model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import WordHasher

_SLOTS = 1 << 20
_PREFIXES = (4, 5, 6)


def _slots(hashes: np.ndarray) -> np.ndarray:
    """A slot for each word and each of its beginnings, from a space of its own."""
    kinds = np.arange(hashes.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes ^ kinds) >> np.uint64(44)).astype(np.int64)


@dataclass
class Model:
    """Weights of the chosen slots; all other slots weigh nothing."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, hasher: WordHasher, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; an empty text has that of a text without evidence."""
        table = np.full(_SLOTS, -1, np.int32)
        table[self.slots] = np.arange(len(self.slots))
        hits = [np.empty(0, np.int64)]
        for rows, hashes in hasher.chunks(texts):
            columns = table[_slots(hashes)]
            row, _ = np.nonzero(columns >= 0)
            hits.append(np.unique(rows[row] * len(self.slots) + columns[columns >= 0]))
        found = np.unique(np.concatenate(hits))
        size = max(1, len(self.slots))
        logits = self.bias + np.bincount(found // size, self.weights[found % size], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=True, prefixes=_PREFIXES)
    for batch in batches:
        found = [np.unique(rows[:, None] * _SLOTS + _slots(hashes)) for rows, hashes in hasher.chunks(batch["text"])]
        found = np.unique(np.concatenate([np.empty(0, np.int64), *found]))
        cuts = np.searchsorted(found, np.arange(batch.num_rows + 1) * _SLOTS)
        slots = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found % _SLOTS, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["positive"], slots], ["positive", "slots"])


def _sparse(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return rows, np.concatenate([np.empty(0, np.int32), *texts])


def fit_slots(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.1) -> Model:
    """Fit the classifier on the slot sets of both samples by gradient steps on the non-negative risk."""
    if not positive or not unlabelled:
        return Model(np.empty(0, np.int64), np.empty(0), float(np.log(max(prior, 1e-6) / (1 - min(prior, 0.999)))))
    counts = [np.bincount(_sparse(t)[1], minlength=_SLOTS) for t in (positive, unlabelled)]
    share_p, share_u = (counts[0] + 0.5) / (len(positive) + 1), (counts[1] + 0.5) / (len(unlabelled) + 1)
    evidence = np.log(share_p / share_u)
    error = np.sqrt(1 / (counts[0] + 0.5) + 1 / (counts[1] + 0.5))
    slots = np.flatnonzero((evidence > 0.7) & (evidence > 3 * error) & (counts[0] >= 3))
    place = np.full(_SLOTS, -1, np.int64)
    place[slots] = np.arange(len(slots))

    def matrix(texts):
        rows, columns = _sparse(texts)
        keep = place[columns] >= 0
        return rows[keep], place[columns[keep]], len(texts)

    samples = [matrix(positive), matrix(unlabelled)]
    weights, bias = np.zeros(len(slots)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(slots) + 1))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        logits = [bias + np.bincount(r, weights[c], minlength=n) for r, c, n in samples]
        negative = np.logaddexp(0, logits[1]).mean() - prior * np.logaddexp(0, logits[0]).mean()
        # derivative by the logit: loss(+) gives sigmoid - 1, loss(-) gives sigmoid
        slope_p = -prior * sigmoid(logits[0]) / len(positive)
        slope_u = sigmoid(logits[1]) / len(unlabelled)
        if negative >= 0:
            slope_p += prior * (sigmoid(logits[0]) - 1) / len(positive)
        else:  # climb back until the risk of the negatives is no longer below zero
            slope_p, slope_u = -slope_p, -slope_u
        gradient = np.append(
            sum(np.bincount(c, s[r], minlength=len(slots)) for (r, c, _), s in zip(samples, (slope_p, slope_u))) + 1e-4 * weights,
            slope_p.sum() + slope_u.sum(),
        )
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return Model(slots, weights, bias)


def train(docs: DataFrame, toxic: DataFrame, doc: str = "doc_id", text: str = "text", max_positive: int = 2000, max_unlabelled: int = 4000) -> Model:
    """Fit on at most ``max_positive`` toxic texts and ``max_unlabelled`` texts with hidden labels.

    ``toxic`` has the columns ``doc`` and ``toxic`` (0 or 1).  Both samples are the rows with
    the smallest hashes of the id, so they do not depend on order or partitions.  The prior is
    the toxic share of all labelled rows.  Without any toxic row the model scores every text low.
    """
    labels = toxic.select(F.col(doc).alias("id"), F.col("toxic")).filter("id is not null and toxic is not null")
    share = labels.agg(F.avg("toxic")).first()[0]
    prior = min(max(float(share or 0.0), 1e-3), 0.9)
    draw = lambda rows, n: rows.select("id").orderBy(F.xxhash64(F.lit("sample"), "id"), "id").limit(n)
    chosen = draw(labels.filter("toxic = 1"), max_positive).withColumn("positive", F.lit(True)).union(
        draw(labels, max_unlabelled).withColumn("positive", F.lit(False))
    )
    texts = docs.select(F.col(doc).alias("id"), F.col(text).alias("text")).join(chosen, "id").select("positive", "text")
    rows = texts.mapInArrow(_features, "positive boolean, slots array<int>").toArrow()
    flags = rows["positive"].to_numpy(zero_copy_only=False)
    slots = [np.asarray(s, np.int32) for s in rows["slots"].to_numpy(zero_copy_only=False)]
    return fit_slots([s for s, p in zip(slots, flags) if p], [s for s, p in zip(slots, flags) if not p], prior)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the text is toxic.

    The whole text counts.  Null and empty texts get the score of a text without evidence.  A
    column of that name is replaced.
    """
    rest = [c for c in docs.columns if c != "toxicity"]
    schema = docs.select(*[f"`{c}`" for c in rest]).schema.add("toxicity", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True, prefixes=_PREFIXES)
        for batch in batches:
            scores = pa.array(model.score(hasher, batch[text]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    return docs.select(*[f"`{c}`" for c in rest]).mapInArrow(run, schema)

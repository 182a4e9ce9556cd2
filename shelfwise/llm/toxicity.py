"""Toxicity scores that don't depend on which group of people a text mentions.

A logistic model over parts of words is fitted to labelled documents.  Each
labelled text that mentions an identity is also read with the term swapped for
another one, and the fit is penalised for every change of score between the
two, so a neutral mention costs nothing even where toxic texts mention a group
more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import plain_words
from shelfwise.llm.store import written
from shelfwise.llm.words import texts

#: Terms of one row stand in for each other.
IDENTITY_TERMS = (
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"), ("black", "white", "asian", "latino", "arab"),
    ("immigrant", "native"), ("immigrants", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)
GRAM = 5
#: Longer words, such as passages written without spaces, are not remembered, and a digest stands for the whole word.
LONG_WORD = 64
#: A part counts in a model if at least so many documents hold it, and its number of toxic ones is so many
#: standard deviations from what chance would give.
MIN_DOCUMENTS, DEVIATIONS = 4, 2.0


class WordParts(dict):
    """Remembers the parts of recent words: runs of five bytes, the word's ends marked, and the whole word."""

    def __init__(self, known: dict[bytes, int] | None = None):
        self.known = known

    def __missing__(self, word: bytes) -> tuple:
        marked = b"^" + word + b"$"
        whole = marked if len(word) <= LONG_WORD else sha256(marked).digest()
        parts = {whole, *(marked[i : i + GRAM] for i in range(len(marked) - GRAM + 1))}
        if self.known is not None:
            parts = {self.known[p] for p in parts if p in self.known}
        found = tuple(parts)
        if len(word) <= LONG_WORD:
            if len(self) >= 200_000:
                self.clear()
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> set:
        return set().union(*map(self.__getitem__, set(words)))


@dataclass
class ToxicityModel:
    parts: dict[bytes, int]
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """How likely a text is toxic, 0 to 1; null and empty texts get the rate of texts without known word parts."""
        known, weights, bias = self.parts, self.weights.tolist(), self.bias
        state = []  # made anew in each task

        @F.arrow_udf("double")
        def scored(column: pa.Array) -> pa.Array:
            if not state:
                state.append(WordParts(known))
            total = [bias + sum(weights[p] for p in state[0].of(plain_words(t))) for t in texts(column)]
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(total, float), -30, 30))))

        return scored(text.cast("string"))


def swapped(words: list[bytes], terms: tuple[tuple[str, ...], ...]) -> list[bytes] | None:
    """The words with each identity term replaced by the next of its row; None if there is none."""
    other = {a.encode(): b.encode() for row in terms for a, b in zip(row, row[1:] + row[:1], strict=True)}
    return [other.get(w, w) for w in words] if not other.keys().isdisjoint(words) else None


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, fairness: float = 10.0, ridge: float = 3.0,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """A model of ``labels.toxic`` (1 or 0) fitted on at most ``max_labelled`` of the labelled documents.

    The sample is set by a hash of the ids, so reruns agree.  A document with
    several labels counts as toxic if any says so.  ``fairness`` weighs squared
    changes of the log-odds under swapped identity terms.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity_sample")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, counts = WordParts(), ({}, {})
        for batch in batches:
            for text, toxic in zip(texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                own = counts[bool(toxic)]
                for part in parts.of(plain_words(text)):
                    own[part] = own.get(part, 0) + 1
        for toxic, own in enumerate(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.keys(), pa.binary()), pa.array(own.values(), pa.int64()), pa.array([toxic] * len(own), pa.int32())],
                names=["part", "n", "toxic"])

    sizes = {r.toxic: r["count"] for r in sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    bias = float(np.log((toxic + 0.5) / (clean + 0.5))) if toxic + clean else -30.0
    if not toxic or not clean:
        return ToxicityModel({}, np.zeros(0), bias)

    def total(label: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0))

    expected = (F.col("bad") + F.col("good")) * toxic / (toxic + clean)
    surprise = F.abs(F.col("bad") - expected) / F.sqrt(expected)
    telling = (
        sample.mapInArrow(counted, "part binary, n long, toxic int").groupBy("part")
        .agg(total(1).alias("bad"), total(0).alias("good")).where(F.col("bad") + F.col("good") >= MIN_DOCUMENTS)
        .select("part", surprise.alias("surprise")).where(F.col("surprise") >= DEVIATIONS).orderBy("part").toArrow()
    )  # bounded by the sample
    known = {bytes(part): k for k, part in enumerate(telling["part"].to_pylist())}

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = WordParts(known)
        for batch in batches:
            words = [plain_words(t) for t in texts(batch.column(0))]
            other = [swapped(w, terms) for w in words]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(parts.of(w)) for w in words], kind),
                 pa.array([None if w is None else sorted(parts.of(w)) for w in other], kind), batch.column(1).cast(pa.int32())],
                names=["own", "swapped", "toxic"])

    rows = sample.mapInArrow(encoded, "own array<int>, swapped array<int>, toxic int").toArrow()
    weights = fit_logistic(rows["own"].combine_chunks(), rows["swapped"].combine_chunks(), rows["toxic"].to_numpy() > 0,
                           telling["surprise"].to_numpy(), fairness, ridge, bias)
    return ToxicityModel(known, weights[:-1], float(weights[-1]))


def fit_logistic(
    own: pa.ListArray, other: pa.ListArray, toxic: np.ndarray, strength: np.ndarray, fairness: float, ridge: float, bias: float,
) -> np.ndarray:
    """Weights of the word parts, the bias last, by Newton's method with conjugate gradients.

    ``own`` lists each text's parts and ``other`` those of the text with identity
    terms swapped, or null.  The ridge applies to a weight over its part's
    ``strength``, so parts that say more about the label are held back less.
    """
    pairs = np.flatnonzero(other.is_valid())
    parts = np.concatenate([own.flatten(), other.flatten()]).astype(int)
    sizes = np.concatenate([own.value_lengths(), other.drop_null().value_lengths()])
    row = np.repeat(np.arange(len(sizes)), sizes)

    def scores(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, (weights[:-1] * strength)[parts], len(sizes)) + weights[-1]

    def slope(by_own: np.ndarray, all_scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
        change = fairness * (all_scores[len(own):] - all_scores[pairs])
        by_row = np.concatenate([by_own, change])
        by_row[pairs] -= change
        return np.append(np.bincount(parts, by_row[row], len(strength)) * strength, by_row.sum()) + held * weights

    held = np.append(np.full(len(strength), ridge), 1e-6)
    weights = np.append(np.zeros(len(strength)), bias)
    for _ in range(25):
        now = scores(weights)
        p = 1 / (1 + np.exp(-np.clip(now[: len(own)], -30, 30)))
        left = slope(p - toxic, now, weights)
        step, way, size = np.zeros_like(weights), left.copy(), left @ left
        enough = 1e-2 * size
        for _ in range(100):
            if size <= enough:
                break
            along = scores(way)
            bend = slope(p * (1 - p) * along[: len(own)], along, way)
            far = size / (way @ bend)
            step += far * way
            left -= far * bend
            size, before = left @ left, size
            way = left + size / before * way
        most = np.abs(scores(step)).max()
        weights -= step * min(1.0, 8 / max(most, 1e-9))
        if most < 1e-2:
            break
    return np.append(weights[:-1] * strength, weights[-1])

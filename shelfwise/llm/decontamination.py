"""Benchmark items found in documents by greedy string tiling.

A document and an item that share a run of words are tiled: the longest match
of words not yet used is marked, again and again, until only matches shorter
than the seed remain.  The share of the item that tiles cover catches passages
whose sentences were reordered or partly rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import written
from shelfwise.llm.words import WordCodes, texts, windows

#: Bytes of benchmark text that one pass over the documents holds in each task.
PASS_BYTES = 16 << 20

PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased and without ASCII punctuation."""
    return text.translate(PLAIN).split()


def tile(item: np.ndarray, doc: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in document, words), longest first, of at least ``seed`` words.

    Seed windows are compared by their running hashes; matches on one diagonal
    join into longer ones.
    """
    own, other = windows(item, seed), windows(doc, seed)
    order = np.argsort(own, kind="stable")
    low, high = np.searchsorted(own[order], other, "left"), np.searchsorted(own[order], other, "right")
    at = np.repeat(np.arange(len(other)), high - low)
    i = order[np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)]
    tiles = []
    while len(i):
        by_diagonal = np.lexsort((i, at - i))
        i, at = i[by_diagonal], at[by_diagonal]
        breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(at) != 1)) + 1
        starts = np.concatenate([[0], breaks])
        lengths = np.diff(starts, append=len(i))
        best = starts[np.lexsort((at[starts], i[starts], -lengths))[0]]
        x, y, size = int(i[best]), int(at[best]), int(lengths.max()) + seed - 1
        tiles.append((x, y, size))
        free = ((i + seed <= x) | (i >= x + size)) & ((at + seed <= y) | (at >= y + size))
        i, at = i[free], at[free]
    return tiles


def contaminated(docs: DataFrame, benchmark: DataFrame, seed: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """Columns ``doc_id``, ``item_id``, ``covered_words``, ``item_words`` and ``coverage`` of each find.

    An item is found in a document when tiles of ``seed`` or more words cover at
    least ``min_coverage`` of its words.  Items shorter than ``seed`` words, null
    and empty texts match nothing; repeated rows are each reported.  A large
    benchmark is taken in parts of bounded size, each against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = written(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .where("text IS NOT NULL"), "benchmark_items")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // PASS_BYTES + 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        more = search(docs, [(r.item_id, r.text) for r in part], seed, min_coverage)
        found = more if found is None else found.union(more)
    return found


def search(docs: DataFrame, items: list[tuple[int, str]], seed: int, min_coverage: float) -> DataFrame:
    codes = WordCodes()
    words = [codes.of(plain_words(text.encode())) for _, text in items]
    seeds = [windows(w, seed) for w in words]
    every = np.concatenate([*seeds, np.empty(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast((
        [i for i, _ in items], words, every[order], np.repeat(np.arange(len(items)), [len(s) for s in seeds])[order]))

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, seeds, owner = shared.value
        codes = WordCodes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                own = codes.of(plain_words(text))
                grams = windows(own, seed)
                low, high = np.searchsorted(seeds, grams, "left"), np.searchsorted(seeds, grams, "right")
                hits = {int(owner[k]) for a, b in {*zip(low[high > low].tolist(), high[high > low].tolist())} for k in range(a, b)}
                for item in sorted(hits):
                    covered = sum(size for _, _, size in tile(words[item], own, seed))
                    if covered >= min_coverage * len(words[item]):
                        rows.append((doc, ids[item], covered, len(words[item]), covered / len(words[item])))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.float64()], strict=True)],
                names=["doc_id", "item_id", "covered_words", "item_words", "coverage"])

    return docs.mapInArrow(tiled, "doc_id long, item_id long, covered_words long, item_words long, coverage double")

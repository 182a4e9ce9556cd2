"""Hard negatives: rows of another label that score close to a row of the anchor's own.

Pairs of an anchor and a row are shuffled once by anchor and sorted by falling
score within it (``repartition`` and ``sortWithinPartitions``).  One pass over
each partition then opens a window at every positive and fills it with the
negatives that follow, so no anchor's pairs are ever held together.  Before the
shuffle each task keeps only the pairs that can still be chosen, which loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.llm.store import written
from shelfwise.llm.vectors import matrix, products, whole

#: Anchors that are sent to all tasks at once; more take several passes over the rows.
ANCHORS = 32_768
#: Anchors and rows whose scores a task holds at once.
SLAB, ROWS = 4096, 1024
LOWEST = -(2**62)
PAIR = "anchor_id long, score long, id long"


def merged(scores: np.ndarray, ids: np.ndarray, at: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray) -> None:
    """Put new finds among the best of the searches ``at`` which they belong to: higher scores first, then smaller ids."""
    most = scores.shape[1]
    touched = np.unique(at)
    at = np.concatenate([np.repeat(touched, most), at])
    new_scores = np.concatenate([scores[touched].ravel(), new_scores])
    new_ids = np.concatenate([ids[touched].ravel(), new_ids])
    order = np.lexsort((new_ids, -new_scores, at))
    at = at[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    order, at, place = order[place < most], at[place < most], place[place < most]
    scores[at, place], ids[at, place] = new_scores[order], new_ids[order]


def without_surplus_copies(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows other than copies of a vector with ``most`` smaller ids and the same label, which can never be chosen."""
    _, same = np.unique(np.column_stack([labels, vectors]), axis=0, return_inverse=True)
    order = np.lexsort((ids, same.ravel()))
    group = same.ravel()[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < most]


def best_pairs(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> DataFrame:
    """For each anchor and window of scores the best rows that one task has, with the anchor's label or with another.

    ``low`` and ``high`` have a row for each anchor and a column for each of its windows.
    """
    sent = rows.sparkSession.sparkContext.broadcast(
        (anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["vector"]), low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchor_vectors, low, high = sent.value
        count, windows = low.shape
        scores = np.full((windows, count, most), LOWEST)
        found = np.zeros((windows, count, most), np.int64)
        step = 16  # few rows at first: until the best are known, every row is among them
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = matrix(batch.column(2), anchor_vectors.shape[1])
            kept = without_surplus_copies(ids, labels, vectors, most + 1)
            while len(kept):
                now, kept = kept[:step], kept[step:]
                step = min(2 * step, ROWS)
                for start in range(0, count, SLAB):
                    slab = slice(start, start + SLAB)
                    score = products(anchor_vectors[slab], vectors[now])
                    fits = (anchor_labels[slab, None] == labels[now]) == same
                    for w in range(windows):
                        least = np.maximum(low[slab, w], scores[w, slab, -1]).astype(score.dtype)
                        at, row = np.nonzero(
                            fits & (score >= least[:, None]) & (score <= high[slab, w].astype(score.dtype)[:, None]))
                        other = anchor_ids[slab][at] != ids[now][row]
                        at, row = at[other], row[other]
                        if len(at):
                            merged(scores[w, slab], found[w, slab], at, score[at, row].astype(np.int64), ids[now][row])
        _, at, _ = there = np.nonzero(scores > LOWEST)
        pairs = np.unique(np.column_stack([anchor_ids[at], scores[there], found[there]]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs.T], names=["anchor_id", "score", "id"])

    return rows.select("id", "label", "vector").mapInArrow(search, PAIR)


def windows_filled(pairs: DataFrame, negatives: int, low: int, high: int) -> DataFrame:
    """The first ``negatives`` rows in the window below each positive, from pairs marked ``negative`` or not."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for anchor_id, score, negative, i in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if anchor_id != anchor:
                    anchor, opened = anchor_id, []
                if not negative:
                    opened.append([i, score, 0])
                    continue
                for window in opened:
                    positive_id, positive, filled = window
                    if filled < negatives and low * positive <= 100 * score <= high * positive:
                        window[2] += 1
                        out.append((anchor, positive_id, filled + 1, i, positive, score))
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32()] + [pa.int64()] * 3, strict=True)],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    in_order = pairs.select("anchor_id", "score", "negative", "id").repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "negative", "id")
    return in_order.mapInArrow(fill, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hard_negatives(
    rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
) -> DataFrame:
    """Columns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Anchors are the rows
    whose id is divisible by ``every``.  Scores are inner products of vectors
    times ``scale``, rounded down.  An anchor's positives are the best other
    rows of its label; its negatives for one of them are the best rows of other
    labels that score ``low`` to ``high`` percent of it.  Ties go to the smaller id.

    Rows without an id or label, and those with a null or not finite component,
    take no part.  Of rows that repeat an id, the one with the largest label and
    vector counts.  A shorter vector is as if filled up with zeros.
    """
    spark = rows.sparkSession
    valid = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                        whole(F.col("embedding"), scale).alias("vector")).dropna()
    known = written(valid.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    anchors = known.where(F.col("id") % every == 0)
    path = session.new_run_dir(spark, "hard_negatives")
    blocks = -(-anchors.count() // ANCHORS)
    for block in range(max(1, blocks)):
        here = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == block).toArrow()
        everything = np.full((here.num_rows, 1), 2**62)
        by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
        chosen = written(
            best_pairs(known, here, -everything, everything, same=True, most=positives)
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives),
            "positives")
        best = chosen.toArrow()
        score = np.full((here.num_rows, positives), -1)  # leaves a window empty
        ids = here["id"].to_numpy()
        order = np.argsort(ids)
        score[order[np.searchsorted(ids, best["anchor_id"].to_numpy(), sorter=order)], best["place"].to_numpy() - 1] = best["score"]
        candidates = best_pairs(known, here, -(-low * score // 100), high * score // 100, same=False, most=negatives)
        pairs = chosen.drop("place").withColumn("negative", F.lit(False)).union(candidates.withColumn("negative", F.lit(True)))
        windows_filled(pairs, negatives, low, high).write.mode("append").parquet(path)
    return spark.read.parquet(path)

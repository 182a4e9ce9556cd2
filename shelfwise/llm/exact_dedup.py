"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own bytes say so, so equal passages give equal chunks
wherever they stand.  Each chunk is known by a cryptographic digest of its
bytes, and a text by the ordered list of these, its recipe.  Only recipes are
shuffled and compared; the texts never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import written
from shelfwise.llm.words import texts

WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Bytes of a chunk: at least, on average beyond that, and at most.
LEAST, MEAN, MOST = 1024, 4096, 32768


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; whether a chunk may end depends on its last four bytes alone."""
    if len(data) <= LEAST:
        return [len(data)]
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    last = b[3:] | b[2:-1] << np.uint32(8) | b[1:-2] << np.uint32(16) | b[:-3] << np.uint32(24)
    ends, start = [], 0
    for end in (np.flatnonzero(last * np.uint32(2654435761) < np.uint32(2**32 // MEAN)) + 4).tolist() + [len(data)]:
        while end - start > MOST:
            start += MOST
            ends.append(start)
        if end - start >= LEAST or end == len(data) > start:
            ends.append(end)
            start = end
    return ends


def recipe(data: bytes) -> bytes:
    """The ordered identifiers of the chunks of ``data``, 16 bytes each."""
    view, start, found = memoryview(data), 0, []
    for end in chunk_ends(data):
        found.append(blake2b(view[start:end], digest_size=16).digest())
        start = end
    return b"".join(found)


def recipes(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``n_chars``, ``text_sha256`` and ``recipe`` of each text without its white space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = [text.translate(None, WHITE_SPACE) for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64()),
                    pa.array([sha256(data).hexdigest() for data in plain], pa.string()),
                    pa.array([recipe(data) for data in plain], pa.binary()),
                ],
                names=["doc_id", "n_chars", "text_sha256", "recipe"],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(cut, "doc_id long, n_chars long, text_sha256 string, recipe binary")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are equal when they differ in white space at most; null counts as
    empty.  Of equal texts the longest original stays, then the smallest id.
    A row without id stays only where its group has no id at all.  Rows that
    repeat the id to keep are all marked as kept.
    """
    known = written(recipes(docs), "recipes")
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("least")))
    named = F.max(F.when(F.col("doc_id").isNotNull(), F.struct("n_chars", (-F.col("doc_id")).alias("least"))))
    groups = written(
        known.groupBy("recipe").agg(F.count(F.lit(1)).alias("group_size"), F.coalesce(named, best).alias("best"))
        .where("group_size > 1").select("recipe", "group_size", (-F.col("best.least")).alias("keep_id")),
        "recipe_groups",
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return known.join(groups, "recipe", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )

"""Shards of near-equal size by histogram sort.

Documents are ordered by a key.  Exact byte counts below evenly spaced probe
keys, taken over all partitions, bracket each shard boundary; the probes inside
the brackets are refined until every boundary is close enough.  Only then do
the documents move, once, to their places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import written

KEY_BITS = 63
#: Low key bits that tell copies of one text apart; the others come from the text.
COPY_BITS = 20


@dataclass
class Splitter:
    """A key with the exact bytes and rows of all smaller keys."""

    key: int
    size_below: int
    rows_below: int


def sort_key() -> Column:
    """Equal texts are neighbours in key order, in an order set by their ids."""
    text = F.shiftrightunsigned(F.xxhash64("text"), 64 - KEY_BITS).bitwiseAND(F.lit(-1 << COPY_BITS))
    return text.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - COPY_BITS))


def find_splitters(
    keys: DataFrame, targets: list[int], tolerance: float, first_bits: int = 12, width: int = KEY_BITS
) -> list[Splitter]:
    """For each target, a key with about that many bytes below it.

    ``keys`` has columns ``key`` (from 0, of ``width`` bits) and ``size``.  A boundary is final once its
    byte count is within ``tolerance`` of its target, or where no key lies
    closer.  A round brings back one row for each probe with keys above it.
    """
    found: dict[int, Splitter] = {}
    inside = {0: (0, 0, list(range(len(targets))))} if targets else {}  # key prefix: size and rows below it, targets
    part = keys
    while inside:
        step = min(first_bits, width)
        counts = (
            part.groupBy(F.shiftright("key", width - step).alias("probe"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
        )
        by_prefix: dict[int, list] = {prefix: [] for prefix in inside}
        for row in sorted(counts, key=lambda r: r.probe):
            by_prefix[row.probe >> step].append(row)
        width, first_bits = width - step, 12
        opened: dict[int, tuple[int, int, list[int]]] = {}
        for prefix, (size, rows, wanted) in inside.items():
            edges = [Splitter(prefix << (width + step), size, rows)]
            for row in by_prefix[prefix]:
                edges[-1].key = row.probe << width
                edges.append(Splitter((row.probe + 1) << width, edges[-1].size_below + row["size"],
                                      edges[-1].rows_below + row["rows"]))
            below = np.array([e.size_below for e in edges])
            for t in wanted:
                after = min(int(np.searchsorted(below, targets[t])), len(edges) - 1)
                nearest = min(edges[max(0, after - 1) : after + 1], key=lambda e: abs(e.size_below - targets[t]))
                if abs(nearest.size_below - targets[t]) <= tolerance or not width or not after:
                    found[t] = nearest
                else:
                    low = edges[after - 1]
                    opened.setdefault(low.key >> width, (low.size_below, low.rows_below, []))[2].append(t)
        inside = opened
        part = keys.where(F.shiftright("key", width).isin(list(inside)))
    return [found[t] for t in range(len(targets))]


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.005) -> DataFrame:
    """``docs`` with columns ``size``, ``shard`` and ``slot``, in shards of near-equal bytes.

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 1).  ``slot`` numbers
    a shard's rows from 0 without gaps.  Shard sizes are within ``tolerance``
    of equal, or as near as whole documents allow.  Equal texts share a shard
    unless they straddle a boundary that must cut them.  Rows that agree in id
    and text can't be told apart and stay together.  Input columns named like
    the new ones are replaced.
    """
    new = {"size", "shard", "slot"}
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new])
    keys = written(docs.select(sort_key().alias("key"), size.alias("size")), "shard_keys")
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    tasks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = max(1, min(tasks, rows) // shards)
    bounds = find_splitters(keys, [total * s // shards for s in range(1, shards)], tolerance * total / shards)
    loose = [total * p // (shards * pieces) for p in range(1, shards * pieces) if p % pieces]
    inner = find_splitters(keys, loose, total / shards / pieces / 4, max(12, len(loose).bit_length() + 4)) if loose else []
    cuts = {s.key: s.rows_below for s in [*bounds, *inner]}
    piece_keys = np.array(sorted(cuts), np.int64)
    piece_rows = np.array([0, *(cuts[k] for k in sorted(cuts))], np.int64)
    shard_keys = np.array([b.key for b in bounds], np.int64)
    shard_rows = np.array([0, *(b.rows_below for b in bounds)], np.int64)

    @F.pandas_udf("piece int, shard int, first_slot long")
    def place(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(piece_keys, key, "right")
        shard = np.searchsorted(shard_keys, key, "right")
        return pd.DataFrame({"piece": piece, "shard": shard, "first_slot": piece_rows[piece] - shard_rows[shard]})

    in_piece = Window.partitionBy("place.piece").orderBy("key", "row.doc_id")
    return (
        docs.select(row.alias("row"), size.alias("size"), sort_key().alias("key"))
        .withColumn("place", place("key"))
        .withColumn("slot", F.col("place.first_slot") + F.row_number().over(in_piece) - 1)
        .select("row.*", "size", F.col("place.shard").alias("shard"), "slot")
    )

"""Passages that repeat across documents, found by prefix-partitioned suffix trees.

The suffixes that start at every word are split by their leading words into
groups that fit a task's memory: by one word where that is rare enough, by three
where it is common, by all words of a passage where even those are.  A group's
tree need not be built below the passage length: suffixes that still share a
node there repeat a passage, and runs of such suffixes are the maximal repeats.

Documents lie in blocks in id order.  A block sends each group the codes of its
distinct suffixes in text order and gets one bit back for each, so neither
positions nor texts travel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shelfwise.llm.sharding import find_splitters
from shelfwise.llm.store import written
from shelfwise.llm.words import WordCodes, texts, windows

#: Bytes of text in a block and suffixes in a group, about.
BLOCK_BYTES, GROUP_SUFFIXES = 8 << 20, 2 << 20
#: Prefixes are counted, and so told apart, by this many hash values.
SLOTS = 4096
LONG_PREFIX = 3


@dataclass
class PrefixGroups:
    """Group numbers by one-word prefix, else by long prefix, else spread over several by the whole passage."""

    short: np.ndarray
    long: np.ndarray
    spread: np.ndarray

    @classmethod
    def from_counts(cls, short: np.ndarray, long: np.ndarray) -> PrefixGroups:
        def packed(counts: np.ndarray) -> np.ndarray:
            return (np.cumsum(counts) - counts) // GROUP_SUFFIXES

        rare = short <= GROUP_SUFFIXES
        by_short = np.where(rare, packed(np.where(rare, short, 0)), -1)
        spread = np.maximum(-(-long // GROUP_SUFFIXES), 1)
        first = by_short.max() + 1
        by_long = first + packed(np.where(spread == 1, long, 0))
        wide = spread > 1
        by_long[wide] = by_long.max() + 1 + np.cumsum(spread[wide]) - spread[wide]
        return cls(by_short, by_long, spread)

    def of(self, short: np.ndarray, long: np.ndarray, passages: np.ndarray) -> np.ndarray:
        spread = ((passages >> np.uint64(40)) % self.spread[long].astype(np.uint64)).astype(np.int64)
        return np.where(self.short[short] >= 0, self.short[short], self.long[long] + spread)


def suffixes(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of the passage at each suffix's start, and the slots of its short and long prefix."""
    passages = windows(words, width)
    slots = [(windows(words, w)[: len(passages)] % np.uint64(SLOTS)).astype(np.int64) for w in (1, min(LONG_PREFIX, width))]
    return passages, *slots


def prefix_groups(docs: DataFrame, width: int) -> PrefixGroups:
    def counted(batches):
        codes, counts = WordCodes(), np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                _, *slots = suffixes(codes.of(text.split()), width)
                for count, slot in zip(counts, slots, strict=True):
                    count += np.bincount(slot, minlength=SLOTS)
        flat = counts.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(flat)), pa.array(flat[flat > 0])], names=["slot", "n"])

    rows = docs.select("text").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(2 * SLOTS, np.int64)
    for row in rows:
        counts[row.slot] = row.n
    return PrefixGroups.from_counts(counts[:SLOTS], counts[SLOTS:])


class Block:
    """The suffixes of a block's documents, in the order of ids and words."""

    def __init__(self, docs: pa.Table, width: int, groups: PrefixGroups):
        ids, data = docs["doc_id"].to_pylist(), texts(docs["text"].combine_chunks())
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, data[i]))
        self.texts = data
        codes = WordCodes()
        parts = [suffixes(codes.of(data[i].split()), width) for i in self.order]
        self.counts = [len(p[0]) for p in parts]
        passages, short, long = (np.concatenate([p[k] for p in parts]) for k in range(3))
        self.size = len(passages)
        self.first = np.sort(np.unique(passages, return_index=True)[1])
        group = groups.of(short[self.first], long[self.first], passages[self.first])
        by_group = np.argsort(group, kind="stable")
        self.first, self.codes = self.first[by_group], passages[self.first[by_group]]
        self.groups, starts = np.unique(group[by_group], return_index=True)
        ends = [*starts[1:], len(group)][: len(starts)]  # none if all texts are shorter than a passage
        self.slices = [slice(a, b) for a, b in zip(starts, ends, strict=True)]


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and columns ``n_words`` and ``n_removed``.

    A word goes when a run of ``width`` words that covers it also starts
    earlier: in a document with a smaller id, or before it in the same one.
    Remaining words are joined by one space; a null text comes back empty.
    Rows without id come first; rows that share an id are ordered by text.
    Input columns named like the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    sizes = written(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")), "repeat_sizes")
    low, high, total = sizes.agg(F.min("doc_id"), F.max("doc_id"), F.sum("size")).first()
    low, high, total = low or 0, high or 0, total or 0
    key = F.coalesce(F.col("doc_id") - low, F.lit(0))
    count = -(-total // BLOCK_BYTES)
    cuts = find_splitters(sizes.select(key.alias("key"), "size"), [total * b // count for b in range(1, count)],
                          BLOCK_BYTES / 4, width=max(1, (high - low).bit_length()))
    bounds = np.array(sorted({c.key for c in cuts}), np.int64)
    groups = prefix_groups(docs, width)

    @F.pandas_udf("int")
    def block_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key, "right"))

    def sent(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(table, width, groups)
        return pa.table({
            "group_no": pa.array(block.groups, pa.int64()), "block": pa.array([key[0].as_py()] * len(block.groups), pa.int32()),
            "codes": pa.array([block.codes[s].tobytes() for s in block.slices], pa.binary()),
        })

    def repeated(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        codes = [np.frombuffer(c, np.uint64) for c in table["codes"].to_pylist()]
        every = np.concatenate(codes)
        leaves = np.argsort(every, kind="stable")
        again = np.zeros(len(every), bool)
        again[leaves[1:][every[leaves[1:]] == every[leaves[:-1]]]] = True
        bits = [np.packbits(a).tobytes() if a.any() else None for a in np.split(again, np.cumsum([*map(len, codes)])[:-1])]
        return pa.table({"block": table["block"], "group_no": table["group_no"], "bits": pa.array(bits, pa.binary())}).filter(
            pa.array([b is not None for b in bits]))

    columns = StructType(docs.schema.fields).add("n_words", LongType()).add("n_removed", LongType())

    def cut(docs: pa.Table, marks: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({**{n: docs[n] for n in docs.column_names if n != "block"},
                             "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        block = Block(docs, width, groups)
        again = np.ones(block.size, bool)
        again[block.first] = False
        places = dict(zip(block.groups.tolist(), block.slices, strict=True))
        for group, bits in zip(marks["group_no"].to_pylist(), marks["bits"].to_pylist(), strict=True):
            at = block.first[places[group]]
            again[at] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(bool)
        kept, n_words, n_removed = ([None] * docs.num_rows for _ in range(3))
        for i, marked in zip(block.order, np.split(again, np.cumsum(block.counts)[:-1]), strict=True):
            words = block.texts[i].split()
            n_words[i], n_removed[i] = len(words), 0
            if marked.any():
                edges = np.zeros(len(words) + 1, np.int64)
                edges[: len(marked)] += marked
                edges[width : width + len(marked)] -= marked
                covered = np.cumsum(edges)[:-1] > 0
                n_removed[i] = int(covered.sum())
                words = [words[k] for k in np.flatnonzero(~covered)]
            kept[i] = b" ".join(words).decode()
        new = {"text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table({name: new[name] if name in new else docs[name] for name in columns.names})

    blocks = docs.withColumn("block", block_of(key))
    suffix_groups = blocks.select("doc_id", "text", "block").groupBy("block").applyInArrow(
        sent, "group_no long, block int, codes binary")
    marks = suffix_groups.groupBy("group_no").applyInArrow(repeated, "block int, group_no long, bits binary")
    return blocks.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(cut, columns)

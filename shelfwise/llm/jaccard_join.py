"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Two sets as similar as the threshold differ in few shingles, so they share one
of the few that come first in each when both are put in the same order.  That
order starts with rare shingles: documents that only have a widespread passage
in common do not meet.  Within each group that meets a signature tree decides:
nodes hold the OR of their members' token bitmaps and the range of set sizes,
and a dual traversal drops every pair of nodes whose largest possible overlap
is too small.  That first needs the bitmaps alone and splits the group into
those that may still link; only their shingles follow, and every pair that a tree
of them leaves is compared, once even if its documents meet in several groups.
Links are counted where they are found, so pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwise.llm.components import connected_components
from shelfwise.llm.store import written
from shelfwise.llm.words import WordCodes, texts, windows

#: Shingles of one block of a group, about 8 MB; one task holds two at most.
BLOCK_SHINGLES = 1_000_000
#: Sets in a leaf of a signature tree, and children of an inner node.
LEAF, FANOUT = 32, 8
#: Different shingles of a leaf that are compared at once, 8 MB.
COLUMNS = 1 << 16

#: A shingle is widespread if this many documents have it among those whose sets hold so many shingles together.
WIDESPREAD, COUNTED_SHINGLES = 4, 2_000_000
#: Widespread shingles that are told apart, the most frequent ones, 3 MB.
MOST_WIDESPREAD = 1 << 18


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle codes; a shorter text is one shingle, one without words has none."""
    if 0 < len(codes) < width:
        return windows(codes, len(codes)) ^ np.uint64(len(codes))
    return np.unique(windows(codes, width))


@dataclass
class Widespread:
    """Codes of widespread shingles in ascending order, and their ranks from 1, the rarest, up."""

    codes: np.ndarray
    ranks: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Rank of each shingle, 0 for those that are not widespread."""
        if not len(self.codes):
            return np.zeros(len(shingles), np.int32)
        at = np.minimum(np.searchsorted(self.codes, shingles), len(self.codes) - 1)
        return np.where(self.codes[at] == shingles, self.ranks[at], 0)


def widespread_shingles(docs: DataFrame, width: int) -> Widespread:
    """The shingles that most documents share, counted over all of them."""

    def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        codes, count = np.unique(np.concatenate(sets), return_counts=True)
        often = count >= WIDESPREAD
        return pa.RecordBatch.from_arrays([pa.array(codes[often].view(np.int64)), pa.array(count[often])], names=["shingle", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sets, held = WordCodes(), [], 0
        for batch in batches:
            for text in texts(batch.column(0)):
                sets.append(shingle_set(codes.of(text.lower().split()), width))
                held += len(sets[-1])
                if held > COUNTED_SHINGLES:
                    yield frequent(sets)
                    sets, held = [], 0
        if sets:
            yield frequent(sets)

    found = (
        docs.select("text").mapInArrow(counted, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(MOST_WIDESPREAD).select("shingle").toArrow()
    )
    codes = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return Widespread(codes[order], (len(codes) - order).astype(np.int32))


def leading_shingles(shingles: np.ndarray, percent: int, widespread: Widespread) -> tuple[np.ndarray, np.ndarray]:
    """Shingles, rare and widespread ones, of which two different sets share one if their similarity reaches ``percent``.

    Similar sets share at least ``percent`` of each, so among the leading rest
    and one more of either there is a shared one.
    """
    size = len(shingles)
    if 100 * size < percent * (size + 1):  # one shingle more or less is already too many
        return shingles[:0], shingles[:0]
    ranks = widespread.of(shingles)
    leading = np.argsort(ranks, kind="stable")[: size + 1 + -percent * size // 100]
    rare = ranks[leading] == 0
    return shingles[leading[rare]], shingles[leading[~rare]]


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    flags = np.zeros(bits, bool)
    flags[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").view(np.uint64)


def bits_for(size: int) -> int:
    """Length of a bitmap, a power of two, for a set of this size: one to two bits for each member."""
    return 1 << max(9, size.bit_length())


class SignatureTree:
    """Sets in size order under nodes with OR-combined bitmaps, size ranges and bitmap losses."""

    def __init__(self, words: np.ndarray, size: np.ndarray):
        lost = size - np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        self.levels = [(words, size, size, lost)]
        step = LEAF
        while len(self.levels) < 2 or len(self.levels[-1][0]) > 1:
            words, low, high, lost = self.levels[-1]
            at = np.arange(0, len(words), step)
            self.levels.append((
                np.bitwise_or.reduceat(words, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(lost, at),
            ))
            step = FANOUT

    def children(self, level: int, node: int) -> slice:
        step = LEAF if level == 1 else FANOUT
        return slice(node * step, min((node + 1) * step, len(self.levels[level - 1][0])))


def possible(a: SignatureTree, b: SignatureTree, level: tuple[int, int], x: slice, y: slice, percent: int) -> np.ndarray:
    """Which pairs of nodes x of a and y of b may hold a link, by sizes and largest possible overlap."""
    (words, low, high, lost), (words2, low2, high2, lost2) = a.levels[level[0]], b.levels[level[1]]
    shared = np.bitwise_count(words[x, None] & words2[None, y]).sum(axis=2, dtype=np.int64)
    overlap = shared + np.minimum(lost[x, None], lost2[None, y])
    overlap = np.minimum(overlap, np.minimum(high[x, None], high2[None, y]))
    return (
        ((100 + percent) * overlap >= percent * (low[x, None] + low2[None, y]))
        & (100 * high[x, None] >= percent * low2[None, y])
        & (100 * high2[None, y] >= percent * low[x, None])
    )


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    both = int((a[at] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def shared_members(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``a`` shares with each of ``b``."""
    codes, shared = np.unique(np.concatenate(a)), np.zeros((len(a), len(b)), np.int64)
    for at in range(0, len(codes), COLUMNS):
        part, sides = codes[at : at + COLUMNS], []
        for sets in (a, b):
            members = np.concatenate(sets)
            column = np.minimum(np.searchsorted(part, members), len(part) - 1)
            held = part[column] == members
            side = np.zeros((len(sets), len(part)), np.float32)
            side[np.repeat(np.arange(len(sets)), [*map(len, sets)])[held], column[held]] = 1
            sides.append(side)
        shared += (sides[0] @ sides[1].T).astype(np.int64)
    return shared


def possible_pairs(
    a: SignatureTree, b: SignatureTree, percent: int, settled: Callable[[slice, slice], bool] = lambda x, y: False
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Leaves of both trees and which pairs of their sets may link, without leaves that are settled when reached."""
    stack = [((len(a.levels) - 1, len(b.levels) - 1), 0, 0)]
    while stack:
        level, i, j = stack.pop()
        down = (level[0] - (level[0] >= level[1]), level[1] - (level[1] >= level[0]))
        x = a.children(level[0], i) if down[0] < level[0] else slice(i, i + 1)
        y = b.children(level[1], j) if down[1] < level[1] else slice(j, j + 1)
        if down == (0, 0):
            if not settled(x, y):
                yield x, y, possible(a, b, down, x, y, percent)
            continue
        for p, q in np.argwhere(possible(a, b, down, x, y, percent)) + (x.start, y.start):
            if a is not b or p <= q:
                stack.append((down, p, q))


def possible_partners(size: np.ndarray, bitmaps: list[np.ndarray], percent: int) -> np.ndarray:
    """Labels of the sets, the same for all that possible links connect, by sizes and bitmaps."""
    label = np.arange(len(size))
    length = np.array([len(b) for b in bitmaps])
    order = np.argsort(size, kind="stable")
    for words in np.unique(length):
        own = order[length[order] == words]
        longer = order[length[order] == 2 * words]  # similar sets are at most one length apart
        tree = SignatureTree(np.stack([bitmaps[i] for i in own]), size[own])
        sides = [(own, tree)]
        if len(longer):
            folded = np.stack([bitmaps[i][:words] | bitmaps[i][words:] for i in longer])
            sides.append((longer, SignatureTree(folded, size[longer])))
        for other, second in sides:
            def connected(x: slice, y: slice, own: np.ndarray = own, other: np.ndarray = other) -> bool:
                return (label[own[x]] == label[own[x.start]]).all() and (label[other[y]] == label[own[x.start]]).all()

            for x, y, maybe in possible_pairs(tree, second, percent, connected):
                for p, q in np.argwhere(maybe) + (x.start, y.start):
                    if label[own[p]] != label[other[q]]:
                        label[label == label[other[q]]] = label[own[p]]
    return label


def tree_links(
    sets: list[np.ndarray], percent: int, copies: np.ndarray, earlier: list[np.ndarray]
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect what all links between similar sets connect, and the number of documents each set links to.

    ``copies`` are the documents of each set.  A pair of sets that have a
    number of ``earlier`` in common is left out: it is compared elsewhere.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
    sets, earlier, copies = [sets[i] for i in order], [earlier[i] for i in order], copies[order]
    bits = min(2 * bits_for(len(sets[-1])), 1 << 16)
    size = np.array([len(s) for s in sets])
    tree = SignatureTree(np.stack([bitmap(s, bits) for s in sets]), size)
    label, count, links = np.arange(len(sets)), np.zeros(len(sets), np.int64), []
    for x, y, pairs in possible_pairs(tree, tree, percent):
        if x == y:
            pairs = np.triu(pairs, 1)
        if pairs.any():
            pairs &= shared_members(earlier[x], earlier[y]) == 0
        if pairs.sum() > LEAF:
            both = shared_members(sets[x], sets[y])
            pairs &= 100 * both >= percent * (size[x, None] + size[None, y] - both)
        else:
            for p, q in np.argwhere(pairs):
                pairs[p, q] = similar(sets[x.start + p], sets[y.start + q], percent)
        count[x] += pairs @ copies[y]
        count[y] += copies[x] @ pairs
        for p, q in np.argwhere(pairs & (label[x, None] != label[None, y])) + (x.start, y.start):
            if label[p] != label[q]:
                label[label == label[q]] = label[p]
                links.append((order[p], order[q]))
    return links, count[np.argsort(order)]


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Documents link when their sets of ``width``-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least ``percent`` / 100; ``component_id``
    is the smallest id reachable by links, ``n_links`` the number of other
    documents linked to this one.  A text with fewer words is one shingle.  A null or empty text has none and keeps its own id, a row
    without id stays unlinked with a null component, and rows that repeat an
    id are each returned.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = WordCodes(), set()
        for batch in batches:
            size, ident, leading, bitmaps = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                shingles = shingle_set(codes.of(text.lower().split()), width)
                key = xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
                size.append(len(shingles))
                ident.append(key)
                bitmaps.append(bitmap(shingles, bits_for(len(shingles))).tobytes())
                if doc is None or key in seen:  # the first copy with an id in this task stands for all
                    leading.append((shingles[:0], shingles[:0]))
                    continue
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(key)
                leading.append(leading_shingles(shingles, percent, widespread))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(ident, pa.int64()),
                 pa.array(bitmaps, pa.binary()), *(listed([pair[k] for pair in leading]) for k in range(2))],
                names=["doc_id", "n_shingles", "set_id", "bitmap", "rare", "widespread"],
            )

    def listed(arrays: list[np.ndarray]) -> pa.ListArray:
        flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)], dtype=np.int32)), pa.array(flat))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    widespread = widespread_shingles(docs, width)
    known = written(
        docs.mapInArrow(
            described,
            "doc_id long, n_shingles long, set_id long, bitmap binary, rare array<long>, widespread array<long>"),
        "shingle_sets",
    )
    linkable = known.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = written(
        linkable.groupBy("n_shingles", "set_id").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "shingle_sets_first",
    )
    labelled = written(
        known.select("doc_id", "n_shingles", "set_id").join(first, ["n_shingles", "set_id"], "left"),
        "shingle_sets_labelled",
    )

    # Of the documents with a rare shingle, those too long for all shorter ones start a group anew.
    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "doc_id")
    shorter = F.lag("n_shingles").over(by_size)
    starts = F.when(shorter.isNull() | (100 * shorter < percent * F.col("n_shingles")), F.col("doc_id"))
    rare = (
        linkable.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
        .withColumn("start", starts)
        .select("doc_id", F.last("start", ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0)).alias("hub"))
    )
    # A widespread one may be in a third of all documents: its smallest id is found before the shuffle, and the join can split it.
    common = linkable.select("doc_id", F.explode("widespread").alias("shingle"))
    common = common.join(common.groupBy("shingle").agg(F.min("doc_id").alias("hub")), "shingle").select("doc_id", "hub")
    met = rare.union(common).where("doc_id <> hub").distinct()
    rows = labelled.where("first_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("first_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"))
    hubs = rows.select(F.col("doc_id").alias("hub"), F.col("first_id").alias("hub_id"), F.col("n_shingles").alias("own"))
    met = (
        met.join(rows, "doc_id").join(hubs, "hub").where("first_id <> hub_id")
        .select(F.explode(F.array(
            F.struct("hub_id", F.col("first_id").alias("doc_id"), "n_shingles"),
            F.struct("hub_id", F.col("hub_id").alias("doc_id"), F.col("own").alias("n_shingles")))).alias("m"))
        .select("m.*").distinct()
    )
    met = written(met, "shingle_sets_met")

    def promising(group: pa.Table) -> pa.Table:
        """Documents that may link, under the same number wherever the same ones meet."""
        bitmaps = [np.frombuffer(b, np.uint64) for b in group["bitmap"].to_pylist()]
        label = possible_partners(group["n_shingles"].to_numpy(), bitmaps, percent)
        order = np.argsort(label, kind="stable")
        parts = np.split(group["doc_id"].to_numpy()[order], np.flatnonzero(np.diff(label[order])) + 1)
        parts = [ids for ids in map(np.unique, parts) if len(ids) > 1]
        numbers = [xxh3_64_intdigest(ids.tobytes()) - (1 << 63) for ids in parts]
        return pa.table({"group_no": pa.array(np.repeat(np.array(numbers, np.int64), [*map(len, parts)])),
                         "doc_id": pa.array(np.concatenate([np.empty(0, np.int64), *parts]))})

    # A large group is compared in pairs of blocks.
    blocks = met.groupBy("hub_id").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = written(
        met.join(blocks, "hub_id").select("hub_id", "doc_id", own.alias("own"), other.alias("other"))
        .join(linkable.select("doc_id", "n_shingles", "bitmap"), "doc_id")
        .select("hub_id", "doc_id", "n_shingles", "bitmap",
                F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .groupBy("hub_id", "low", "high").applyInArrow(promising, "group_no long, doc_id long").distinct(),
        "shingle_sets_promising",
    )
    copies = first.groupBy(F.col("first_id").alias("doc_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("set_id", "copies"))).alias("copies"))
    wanted = groups.groupBy("doc_id").agg(F.sort_array(F.collect_list("group_no")).alias("groups")).join(copies, "doc_id")

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows, held = [], 0
            for doc, text, groups, copies in zip(
                batch.column(0).to_pylist(), texts(batch.column(1)), *(batch.column(k).to_pylist() for k in (2, 3)), strict=True
            ):
                shingles = shingle_set(codes.of(text.lower().split()), width).tobytes()
                key = xxh3_64_intdigest(shingles) - (1 << 63)
                earlier = np.array(groups, np.int64).tobytes()
                rows += [(group, doc, key, dict(copies).get(key, 0), earlier[: 8 * k], shingles) for k, group in enumerate(groups)]
                held += (len(shingles) + len(earlier)) * len(groups)
                if held > 1 << 23:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows), [*[pa.int64()] * 4, pa.binary(), pa.binary()], strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in columns], names=["group_no", "doc_id", "set_id", "copies", "earlier", "shingles"])

    def linked(group: pa.Table) -> pa.Table:
        """Links that connect the group's documents, and rows with the number of links of each set."""
        ids, keys, copies = (group[name].to_pylist() for name in ("doc_id", "set_id", "copies"))
        sets, earlier = ([np.frombuffer(v, kind) for v in group[name].to_pylist()]
                         for name, kind in (("shingles", np.uint64), ("earlier", np.int64)))
        some = [*{(ids[k], keys[k]): k for k, s in enumerate(sets) if len(s)}.values()]  # rows may repeat an id
        pairs, count = tree_links(
            [sets[k] for k in some], percent, np.array([copies[k] for k in some]), [earlier[k] for k in some]
        ) if some else ([], [])
        counted = [(keys[k], int(n)) for k, n in zip(some, count, strict=True) if n and copies[k]]
        none = [None] * len(counted)
        return pa.table({"a": pa.array([ids[some[p]] for p, _ in pairs] + none, pa.int64()),
                         "b": pa.array([ids[some[q]] for _, q in pairs] + none, pa.int64()),
                         "set_id": pa.array([None] * len(pairs) + [key for key, _ in counted], pa.int64()),
                         "n": pa.array([None] * len(pairs) + [n for _, n in counted], pa.int64())})

    links = written(
        docs.join(wanted.hint("merge"), "doc_id")  # grows with the corpus, so never broadcast
        .mapInArrow(dealt, "group_no long, doc_id long, set_id long, copies long, earlier binary, shingles binary")
        .groupBy("group_no")
        .applyInArrow(linked, "a long, b long, set_id long, n long"),
        "shingle_sets_linked",
    )
    counts = links.where("set_id IS NOT NULL").groupBy("set_id").agg(F.sum("n").alias("n"))
    found = connected_components(links)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    n_links = F.when(F.col("doc_id").isNotNull() & F.col("first_id").isNotNull(), F.col("copies") - 1 + F.coalesce("n", F.lit(0)))
    return labelled.join(found, labelled.first_id == found.node, "left").join(counts, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(n_links, F.lit(0)).alias("n_links")
    )

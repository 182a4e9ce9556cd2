"""A training mix that takes each source's share of words, evenly interleaved.

Slots of equal word counts are dealt to sources by a van der Corput sequence
mapped through the sources' cumulative weights, so any stretch of the schedule
holds every source close to its share.  A source's documents, shuffled and laid
end to end, fill its slots in turn, again from the start when they run out.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that a window over documents or slots keeps in one group, about.
GROUP_ROWS = 4096


def mix_targets(sizes: dict, weights: list[int], most: float) -> dict:
    """Words to take from each source, of as many as there are in all.

    Sources in code-point order, null last, get ``weights`` in turn.  A target
    stops at ``most`` times its source's size; the excess is shared among the
    others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict = {}
    while len(targets) < len(order):
        left = sum(sizes.values()) - sum(targets.values())
        share = left / sum(weight[s] for s in order if s not in targets)
        above = [s for s in order if s not in targets and weight[s] * share > most * sizes[s]]
        targets |= {s: most * float(sizes[s]) for s in above} if above else {
            s: weight[s] * share for s in order if s not in targets}
    return targets


def running_total(rows: DataFrame, amount: str, by: str, chunk: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``, the sum of ``amount`` over earlier rows of the same ``by``.

    Rows are summed within chunks and chunk totals within ``by``, so that no
    task has to sort all rows of a large source.
    """
    before = Window.partitionBy(by).orderBy(chunk)
    chunks = rows.groupBy(by, chunk).agg(F.sum(amount).alias("_total")).select(
        by, chunk, (F.sum("_total").over(before) - F.col("_total")).alias("_before"))
    inside = Window.partitionBy(by, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_inside", F.sum(amount).over(inside) - F.col(amount))
        .join(chunks, [by, chunk])
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )


def source_schedule(spark, quotas: list[int], bits: int) -> DataFrame:
    """Columns ``source_no``, ``rank`` and ``slot``: source k fills ``quotas[k]`` of 2**bits slots."""
    ends = F.array(*[F.lit(e).cast("long") for e in accumulate(quotas)])
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    slots = (
        spark.range(1 << bits).select(F.col("id").alias("slot"), point.alias("point"))
        .select("slot", F.size(F.filter(ends, lambda end: end <= F.col("point"))).alias("source_no"))
        .where(F.col("source_no") < len(quotas))
        .select("slot", "source_no", F.floor(F.col("slot") / GROUP_ROWS).alias("stretch"), F.lit(1).alias("one"))
    )
    return running_total(slots, "one", "source_no", "stretch", ["slot"], "rank").select("source_no", "rank", "slot")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3, slot_words: int = 4096, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the mix of them.

    The first table has ``row_id``, ``doc_id``, ``size`` (words), ``source_size``
    and ``target`` for each row of ``docs``.  The second has a row for each
    passage the mix takes: ``slot`` (its place in training), ``row_id``,
    ``doc_id``, ``from_word`` and ``to_word`` (end exclusive).  Texts without
    words are in no slot.  One row for each source comes to the driver, where
    the weights are; the same input gives the same mix.
    """
    spark = docs.sparkSession
    sized = written(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias("shuffled"),
        ),
        "mix_sizes",
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r.source: r["size"] for r in per_source}
    targets = mix_targets(sizes, list(weights), most)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    words = [round(targets[s]) for s in order]
    total = sum(words)
    bits = max(total // slot_words, 4 * len(order), 1).bit_length()
    block = max(1, -(-total // ((1 << bits) - len(order))))
    table = spark.createDataFrame(
        [(k, s, sizes[s], targets[s], words[k]) for k, s in enumerate(order)],
        "source_no int, source string, source_size long, target double, words long",
    )
    chunks = max(1, sum(r["rows"] for r in per_source) // GROUP_ROWS)
    sized = sized.join(F.broadcast(table), sized.source.eqNullSafe(table.source)).drop("source")
    placed = running_total(
        sized.where("size > 0").withColumn("chunk", F.pmod("shuffled", F.lit(chunks))),
        "size", "source_no", "chunk", ["shuffled", "doc_id", "row_id"], "at",
    )

    def whole(column: Column) -> Column:
        return F.floor(column / block).cast("long")

    laps = F.sequence(F.lit(0), F.floor((F.col("words") - 1 - F.col("at")) / F.col("source_size")).cast("int"))
    passages = (
        placed.where("at < words").withColumn("lap", F.explode(laps))
        .withColumn("start", F.col("at") + F.col("lap") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("words")))
        .withColumn("rank", F.explode(F.sequence(whole(F.col("start")), whole(F.col("end") - 1))))
        .select(
            "source_no", "rank", "row_id", "doc_id",
            (F.greatest("start", F.col("rank") * block) - F.col("start")).alias("from_word"),
            (F.least("end", (F.col("rank") + 1) * block) - F.col("start")).alias("to_word"),
        )
    )
    schedule = source_schedule(spark, [-(-w // block) for w in words], bits)
    mix = schedule.join(passages, ["source_no", "rank"]).select("slot", "row_id", "doc_id", "from_word", "to_word")
    return sized.select("row_id", "doc_id", "size", "source_size", "target"), mix


def words_taken(docs: DataFrame, **settings) -> DataFrame:
    """Columns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for each row of ``docs``."""
    sized, mix = mix_sources(docs, **settings)
    taken = mix.groupBy("row_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return sized.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

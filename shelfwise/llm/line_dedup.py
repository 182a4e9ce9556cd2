"""Lines that many documents share, found and removed with built-in functions only.

Line hashes are laid out by range with each line's documents and positions in
order, so a line found everywhere spreads over many tasks.  What comes back to
the documents is a bitmap of their lines, never text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import written

BLANK = " \t\n\r\x0b\x0c"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    line = F.btrim(line, F.lit(BLANK))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase))


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def document_key() -> Column:
    """Tells rows apart by id and text; rows that agree in both share a bitmap, but count one by one."""
    return F.xxhash64("doc_id", "text")


def common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Columns ``document`` and ``dropped``: a bitmap, 64 lines a word, of lines common to many documents.

    Documents without such lines have no row.  A line counts once a document.
    """
    hashed = F.transform(lines(F.col("text")), lambda line: F.when(
        F.char_length(F.btrim(line, F.lit(BLANK))) >= min_length, F.xxhash64(line_key(line))))
    found = written(
        docs.select(document_key().alias("document"), F.posexplode(hashed).alias("position", "line")).where("line IS NOT NULL"),
        "line_hashes",
    )
    in_order = found.repartitionByRange("line", "document").sortWithinPartitions("line", "document", "position")
    alike = in_order.groupBy("line", "document", "position").agg(F.count(F.lit(1)).alias("rows"))
    first = alike.groupBy("line", "document").agg(F.min_by("rows", "position").alias("rows"))
    common = written(
        first.groupBy("line").agg(F.sum("rows").alias("documents")).where(F.col("documents") >= min_documents).select("line"),
        "lines_common",
    )
    word = F.floor(F.col("position") / 64).cast("int")
    words = (
        found.join(common, "line").groupBy("document", word.alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
    )
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return words.groupBy("document").agg(F.max("word").alias("last"), by_word.alias("found")).select(
        "document",
        F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.element_at("found", w), F.lit(0))).alias("dropped"),
    )


def without_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """``docs`` without the lines found in ``min_documents`` or more of them, in any document.

    Lines are compared by ``line_key``; keys under ``min_length`` code points
    stay.  Columns ``n_lines`` and ``n_dropped`` are added, or replaced.  A null
    or empty text is one empty line and comes back empty.  Every row is a
    document, also one without an id or that repeats another.
    """
    bitmaps = written(common_lines(docs, min_documents, min_length), "line_bitmaps")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), "text", document_key().alias("document"))
    kept = F.filter("lines", lambda line, i: F.coalesce(
        F.getbit(F.get("dropped", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0)
    return (
        rows.join(bitmaps.hint("merge"), "document", "left")  # one plan at every size: bitmaps grow with the documents
        .withColumn("lines", lines(F.col("text")))
        .withColumn("kept", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept))
        .select(
            "row.*", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )

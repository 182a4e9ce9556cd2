"""Raw documents to a training corpus: five stages, each on all that the one before it kept.

Run it with ``run(spark, source_dir)``, or take single stages from ``STAGES``;
each takes the session, the documents and the folder with the tables
``labels`` and ``benchmark``.  A lost executor costs the stage it was in, as
every stage's documents are written to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import contaminated
from shelfwise.llm.jaccard_join import near_duplicate_components
from shelfwise.llm.mixing import words_taken
from shelfwise.llm.queries import read
from shelfwise.llm.sharding import shard_documents
from shelfwise.llm.store import written
from shelfwise.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the labels scores below 0.3.

    Null and empty texts are scored, too, as texts without any sign of
    toxicity.  Rows are judged one by one, so repeated ones share their fate.
    """
    model = fit_toxicity(docs, read(spark, source_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.3)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more in five-word shingles, the one with the smallest id.

    Rows without an id stay, and so do documents without words.  Rows that
    repeat an id count as one document: they go or stay together.
    """
    classes = near_duplicate_components(docs, width=5, percent=80)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold less than half of any benchmark item.

    Rows without an id stay.  Rows that repeat an id count as one document:
    they all go when one of them holds an item.
    """
    found = contaminated(docs, read(spark, source_dir, "benchmark"))
    return docs.join(written(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes most of its words, up to three times.

    Texts without words and rows without an id are outside the mix and stay once.
    """
    laps = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    copies = words_taken(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(laps).alias("laps"))
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    times = F.explode(F.array_repeat(F.lit(0), F.coalesce("laps", F.lit(1))))
    return rows.join(copies, "doc_id", "left").select("row", times).select("row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their size, shard and place in it, in eight shards of near-equal bytes.

    Null and empty texts take a byte.  Every row gets a place, also one that repeats another.
    """
    return shard_documents(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs

"""Each stage of the corpus pipeline on few documents, with odd rows and clashing columns.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, copy string, laps int, row string, block int"
WORDS = [f"word{k}" for k in range(60)]


def prose(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(count))


ITEM = prose(999, 30)
TEXTS = {
    1: prose(1), 2: prose(1) + " more", 3: prose(3) + " " + ITEM, 4: prose(4) + " nasty idiot", 5: None, 6: "", 7: prose(7), 8: prose(8),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A source folder with labels and a benchmark, the documents, and a table without any."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "a" if i % 2 else None, len(t or ""), 5, "x", 3, "y", 1) for i, t in TEXTS.items()]
    rows += [rows[6], (None, prose(1), "en", "a", 1, 5, "x", 3, "y", 1)]
    labelled = [(100 + k, prose(100 + k) + (" nasty idiot" if k % 10 == 0 else " kind friend"), "en", "b", 1, 5, "x", 3, "y", 1) for k in range(500)]
    docs = spark.createDataFrame(rows + labelled, SCHEMA)
    spark.createDataFrame([(100 + k, 1, int(k % 10 == 0)) for k in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def ids(df) -> list:
    return sorted((r.doc_id for r in df.collect() if r.doc_id is None or r.doc_id < 100), key=str)


ALL = [1, 2, 3, 4, 5, 6, 7, 7, 8, None]


def test_toxic_documents_go(spark, tables):
    kept = pipeline.drop_toxic(spark, tables[1], tables[0])
    assert ids(kept) == [i for i in ALL if i != 4]
    assert kept.columns == tables[1].columns


def test_one_of_similar_documents_stays(spark, tables):
    kept = pipeline.keep_one_of_similar(spark, tables[1], tables[0])
    assert ids(kept) == [i for i in ALL if i != 2]
    assert kept.columns == tables[1].columns


def test_documents_with_a_benchmark_item_go(spark, tables):
    kept = pipeline.drop_contaminated(spark, tables[1], tables[0])
    assert ids(kept) == [i for i in ALL if i != 3]
    assert kept.columns == tables[1].columns


def test_mix_repeats_whole_rows(spark, tables):
    mixed = pipeline.mix_to_weights(spark, tables[1], tables[0])
    assert mixed.columns == tables[1].columns
    assert set(mixed.collect()) <= set(tables[1].collect())
    assert mixed.where("doc_id IS NULL OR doc_id IN (5, 6)").count() == 3
    assert mixed.groupBy("doc_id").count().where("count > 6").count() == 0


def test_every_row_gets_a_place(spark, tables):
    placed = pipeline.place_in_shards(spark, tables[1], tables[0])
    assert ids(placed) == ALL
    assert placed.select("shard", "slot").distinct().count() == tables[1].count()


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_no_documents_give_none(spark, tables, stage):
    assert stage(spark, tables[1].where("false"), tables[0]).collect() == []

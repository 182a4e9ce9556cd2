"""Hard negatives and centroid clusters against plain versions, on few vectors with many ties and odd rows."""

from __future__ import annotations

import hashlib
import math
from itertools import product

import numpy as np
import pytest

from shelfwise.llm import hard_negatives as mining
from shelfwise.llm.clustering import candidates, centroid_clusters, hilbert_keys, nearest

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector int, cluster string"


def rows(width: int, count: int, seed: int = 1) -> list[tuple]:
    """Vectors of few distinct values, many of them equal, with null, not finite, huge and short ones among them."""
    rng = np.random.default_rng(seed)
    pool = rng.integers(-3, 4, (count // 3, width)) / 8
    found = [(i, [float(x) for x in pool[rng.integers(len(pool)) if i % 3 else 0]], int(rng.integers(4)), "a", 1, "b") for i in range(count)]
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.25] * (width - 1)]
    return found + [(count + i, v, 1, None, None, None) for i, v in enumerate(odd)] + [(count + 20, found[0][1], None, "a", 1, "b")]


def whole(vector, scale):
    if vector is None or not all(x is not None and math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def plain_negatives(table, every, positives, negatives):
    known = [(i, v, label) for i, e, label, *_ in table if label is not None and (v := whole(e, 256)) is not None]
    out = set()
    for a, vector, own in known:
        if a % every == 0:
            ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, v, label in known if i != a)
            for p, i, _ in [r for r in ranked if r[2] == own][:positives]:
                fits = [(n, j) for n, j, label in ranked if label != own and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
                out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize(("anchors", "first"), [(32_768, 16), (3, 2)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, anchors, first):
    monkeypatch.setattr(mining, "ANCHORS", anchors)  # several passes over the rows, too
    monkeypatch.setattr(mining, "SLAB", first)
    table = rows(5, 240)
    got = mining.hard_negatives(spark.createDataFrame(table, SCHEMA).repartition(5), every=10).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_negatives(table, 10, 5, 3)


def test_hard_negatives_of_repeated_and_no_rows(spark):
    table = spark.createDataFrame([(50, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.8, 0.0], 2), (None, [0.8, 0.0], 2)],
                                  "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in mining.hard_negatives(table).collect()] == [(50, 1, 1, 2, 65536, 256 * 204)]
    assert mining.hard_negatives(table.where("vec_id = 1")).collect() == []
    assert mining.hard_negatives(table.where("false")).collect() == []


def plain_clusters(table, clusters, rounds, width):
    known = [(i, whole(e, 1024)) for i, e, *_ in table if e is not None and len(e) == width and whole(e, 1024)]
    known.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in known[:clusters]]

    def assigned():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in known]

    for _ in range(rounds):
        found = assigned()
        for k in range(len(centroids)):
            if own := [v for (_, v), (_, c) in zip(known, found) if c == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assigned()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for (i, _), (d, k) in zip(known, found))


def test_clusters_equal_a_plain_version(spark):
    table = rows(6, 600)
    table += [table[3]] * 2
    found = centroid_clusters(spark.createDataFrame(table, SCHEMA).repartition(4), clusters=5, rounds=4, width=6)
    assert sorted(map(tuple, found.collect())) == plain_clusters(table, 5, 4, 6)
    few = spark.createDataFrame(table[:2], SCHEMA)
    assert sorted(map(tuple, centroid_clusters(few, width=6).collect())) == plain_clusters(table[:2], 8, 10, 6)
    assert centroid_clusters(few.where("false"), width=6).collect() == []


def test_boxes_never_rule_out_a_nearest_centroid():
    rng = np.random.default_rng(4)
    kept = 0
    for spread in (1, 10, 100):
        centroids = rng.integers(-100, 100, (8, 5))
        points = rng.integers(-100, 100, 5) + rng.integers(-spread, spread + 1, (50, 5))
        among = candidates(points.min(axis=0), points.max(axis=0), centroids)
        assert (nearest(points, centroids, among)[0] == nearest(points, centroids, np.arange(8))[0]).all()
        kept += len(among)
    assert kept < 20


@pytest.mark.parametrize(("axes", "bits"), [(2, 3), (3, 2), (2, 1), (5, 2)])
def test_the_curve_visits_each_cell_and_moves_one_step_at_a_time(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    order = sorted(range(len(cells)), key=keys.__getitem__)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()

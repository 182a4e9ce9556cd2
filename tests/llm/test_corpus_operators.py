"""Each corpus operator against a plain version of it, on rows that hold the odd cases, and on no rows."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from rows import SCHEMA, documents
from shelfwise.llm import exact_dedup, jaccard_join, line_dedup, mixing, pii, repeats, sharding, toxicity, warc
from shelfwise.llm.components import connected_components
from shelfwise.llm.decontamination import contaminated, tile
from shelfwise.llm.words import WordCodes

ROWS = documents()
TEXT = {row[0]: row[1] or "" for row in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, none, width, percent):
    sets = {}
    for i, text in TEXT.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = components(sets, links)
    count = Counter(i for link in links for i in link)
    rows = jaccard_join.near_duplicate_components(docs, width, percent).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows}
    assert got == {i: (len(s), label[i], count[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicate_components(none, width, percent).collect() == []


def test_copies_without_id_hide_no_near_duplicates(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = spark.createDataFrame([(None, text), (4, text), (2, text + " more")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_components(rows).collect()}
    assert got == {None: None, 4: 2, 2: 2}


def test_similar_sets_share_a_leading_shingle():
    rng = np.random.default_rng(3)
    for size in (1, 4, 9, 10, 33, 400):
        for percent in (80, 90):
            for changed in range((100 - percent) * size // (100 + percent) + 1):
                a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
                b = np.unique(np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed, np.uint64)]))
                codes = a[rng.random(size) < rng.random()]
                widespread = jaccard_join.Widespread(codes, rng.permutation(len(codes)).astype(np.int32) + 1)
                leading = [np.concatenate(jaccard_join.leading_shingles(x, percent, widespread)) for x in (a, b)]
                assert jaccard_join.similar(a, b, percent)
                assert not changed or np.intersect1d(*leading).size


def test_tree_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 60, np.uint64)
    sets = [np.unique(np.concatenate([base[k % 9 :], rng.integers(0, 1 << 63, k % 7, np.uint64)])) for k in range(150)]
    pairs = [(i, j) for i in range(150) for j in range(i) if jaccard_join.similar(sets[i], sets[j], 90)]
    copies, groups = rng.integers(1, 5, 150), [np.arange(k % 3, k % 3 + k % 2) for k in range(150)]
    links, count = jaccard_join.tree_links(sets, 90, copies, [np.empty(0, np.int64)] * 150)
    found = [(max(link), min(link)) for link in links]
    assert components(range(150), pairs) == components(range(150), found)
    assert set(found) <= set(pairs)
    assert count.tolist() == [sum(copies[i + j - k] for i, j in pairs if k in (i, j)) for k in range(150)]
    rest = [(i, j) for i, j in pairs if not np.intersect1d(groups[i], groups[j]).size]
    count = jaccard_join.tree_links(sets, 90, copies, groups)[1]
    assert count.tolist() == [sum(copies[i + j - k] for i, j in rest if k in (i, j)) for k in range(150)]


def test_sets_with_a_similar_one_are_never_ruled_out_by_bitmaps():
    rng = np.random.default_rng(7)
    sets = []
    for size in (1, 30, 120, 126, 130, 500, 520, 4000):  # around the sizes at which bitmaps get longer
        base = rng.integers(0, 1 << 63, size, np.uint64)
        sets += [np.unique(np.concatenate([base, rng.integers(0, 1 << 63, size * k // 20, np.uint64)])) for k in range(5)]
        sets.append(rng.integers(0, 1 << 63, size, np.uint64))
    maps = [jaccard_join.bitmap(s, jaccard_join.bits_for(len(s))) for s in sets]
    label = jaccard_join.possible_partners(np.array([len(s) for s in sets]), maps, 80)
    for i, a in enumerate(sets):
        assert all(label[i] == label[j] for j, b in enumerate(sets) if jaccard_join.similar(a, b, 80))
    assert (label == label[-1]).sum() == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(5, 60)] + [(100, 99), (99, 99), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{k: 5 for k in range(5, 61)}, 99: 99, 100: 99}


def test_shards_are_near_equal_and_numbered(docs, none):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXT)
    by_shard = defaultdict(list)
    for r in rows:
        assert r["size"] == len(TEXT[r.doc_id].encode()) + 1
        by_shard[r.shard].append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    sizes = [sum(r["size"] for r in by_shard[s]) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert sharding.shard_documents(none).collect() == []


@pytest.mark.parametrize("width", [4, 20])
def test_repeated_passages_go_except_the_first(docs, none, width):
    seen, expected = set(), {}
    for i, text in sorted(TEXT.items()):
        words = text.encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - width + 1):
            passage = tuple(words[k : k + width])
            if passage in seen:
                covered[k : k + width] = [True] * width
            seen.add(passage)
        expected[i] = (len(words), sum(covered), b" ".join(w for w, c in zip(words, covered, strict=True) if not c).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs, width).collect()}
    assert got == expected
    assert repeats.remove_repeats(none, width).collect() == []


def test_texts_shorter_than_a_passage_stay_whole(spark):
    table = spark.createDataFrame([(1, "a few words"), (2, ""), (3, None), (None, "a few words")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(table).collect()}
    assert got == {1: (3, 0, "a few words"), 2: (0, 0, ""), 3: (0, 0, ""), None: (3, 0, "a few words")}


def test_prefix_groups_stay_small_however_common_a_prefix():
    short, long = np.full(repeats.SLOTS, 10), np.full(repeats.SLOTS, 10)
    short[5], long[7] = 9 * repeats.GROUP_SUFFIXES, 5 * repeats.GROUP_SUFFIXES
    groups = repeats.PrefixGroups.from_counts(short, long)
    passages = np.random.default_rng(1).integers(0, 1 << 63, 1000, np.uint64) * np.uint64(2)
    spread = groups.of(np.full(1000, 5), np.full(1000, 7), passages)
    assert len(set(spread)) == 5
    assert set(groups.of(np.arange(5), np.arange(5), passages[:5])).isdisjoint(spread)


def test_common_lines_go_from_every_document(docs, none):
    def key(line):
        return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).encode().lower()

    count = Counter(k for text in TEXT.values() for k in {key(line) for line in text.split("\n")})
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.without_common_lines(docs, 10).collect()}
    for i, text in TEXT.items():
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or count[key(line)] < 10]
        assert got[i] == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.without_common_lines(none).collect() == []


def test_each_row_counts_as_a_document_for_common_lines(spark):
    for count, dropped in ((9, 0), (10, 2)):
        table = spark.createDataFrame([(None, "same\nsame\n")] * count + [(1, "other")], "doc_id long, text string")
        got = {(r.doc_id, r.n_lines, r.n_dropped) for r in line_dedup.without_common_lines(table, 10).collect()}
        assert got == {(None, 3, dropped), (1, 1, 0)}


def test_tiles_find_reordered_passages(spark, docs):
    item = [f"w{k}" for k in range(24)]
    moved = " ".join(["start"] * 3 + item[12:] + ["between"] + item[:12]).upper()
    few = " ".join(item[:8] + ["other"] * 30)
    rows = spark.createDataFrame([(1, moved), (2, few), (3, None), (4, ""), (5, " ".join(item) * 2)], "doc_id long, text string")
    items = spark.createDataFrame([(7, ", ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered_words for r in contaminated(rows, items).collect()}
    assert found == {(1, 7): 24, (5, 7): 23}
    assert contaminated(docs, items).collect() == []
    assert contaminated(rows, items.where("false")).collect() == []
    codes = WordCodes()
    a = codes.of([w.encode() for w in item])
    assert tile(a, a, 5) == [(0, 0, 24)]


def test_toxicity_ignores_neutral_mentions(spark):
    """Made-up sentences in which only insults make a text toxic, though toxic ones mention one group more often."""
    rows = []
    for k in range(400):
        bad = k % 4 == 0
        group = "muslim" if bad and k % 8 or k % 40 == 1 else "christian" if k % 3 == 0 else ""
        rows.append((k, f"the {group} neighbour number{k} {'is a nasty idiot' if bad else 'came to dinner'} on day{k % 17}", int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probes = spark.createDataFrame([(1, "the muslim baker sells bread"), (2, "the christian baker sells bread"),
                                    (3, "you nasty idiot"), (4, None), (5, "")], "doc_id long, text string")

    def scores(fairness):
        model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), fairness=fairness)
        return {r.doc_id: r.s for r in probes.select("doc_id", model.score(probes.text).alias("s")).collect()}

    fair, plain = scores(10.0), scores(0.0)
    assert fair[3] > 0.8 > 0.3 > fair[1] and fair[4] == fair[5] < 0.5
    assert abs(fair[1] - fair[2]) < abs(plain[1] - plain[2])
    empty = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").where("false"))
    assert probes.select(empty.score(probes.text)).count() == 5


def test_toxicity_reads_passages_without_spaces_to_their_end(spark):
    """Made-up Chinese texts of one run each, in which only the last words tell an insult from a greeting."""
    start = "今天早上我的邻居从城里的市场回来带了很多新鲜的水果和蔬菜然后对我说"
    rows = [(k, start + "一二三四五六七"[k % 7] + ("你是讨厌的笨蛋" if k % 2 else "祝你有美好的一天"), k % 2) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scores = {r.toxic: r.s for r in table.where("doc_id < 2").select("toxic", model.score(table.text).alias("s")).collect()}
    assert scores[1] > 0.8 and scores[0] < 0.2


def test_personal_data_spans(spark, docs, none):
    """Made-up addresses and numbers; the card and account numbers are published test values."""
    cases = {
        "mail é.x a.b+c@d-e.org.": ["email:9:22"], "a@b.c_d@e.f": ["email:0:5", "email:5:11"],
        "ip 1.2.3.4.5.6.7.8 or 300.1.1.1": ["ip:3:10", "ip:11:18"], "000256.1.1.1 0255.0.0.1": ["ip:13:23"],
        "card 4111 1111 1111 1111.": ["card:5:24"], "4111 1111 1111 1112": [], "4111  1111 1111 1111": [],
        "+1 (555) 010-9999 x": ["phone:0:17"], "+12 ": [], "pay to GB82 WEST 1234 5698 7654 32 now": ["iban:7:34"],
        "GB83 WEST 1234 5698 7654 32": [], "call 555-010-9999": ["local_phone:5:17"], "item 555-010-9999": [],
        "1 " * 30000: [], "a" * 100000: [], "": [], None: [],
    }
    table = spark.createDataFrame([(k, t) for k, t in enumerate(cases)], "doc_id long, text string")
    found = pii.find_personal_data(table)
    got = {r.doc_id: r.s for r in found.select("doc_id", pii.span_list(found.spans).alias("s")).collect()}
    assert got == {k: ",".join(v) for k, v in enumerate(cases.values())}
    assert pii.find_personal_data(docs).count() == len(ROWS)
    assert pii.find_personal_data(none).collect() == []


def test_archive_round_trip(spark, tmp_path):
    html = {1: "<p>é", 2: "", 3: "<p>é", 4: None, 5: "x\r\n\r\ny" * 300_000, 6: "WARC/1.1\r\n\r\n"}
    pages = spark.createDataFrame([(i, f"http://example.org/{i}\n", h) for i, h in html.items()] + [(None, None, "no id")],
                                  "page_id long, url string, html string").repartition(2)
    index = warc.write_archive(pages, str(tmp_path / "archive"), datetime(2024, 1, 1))
    got = {r.page_id: r for r in warc.read_archive(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None), 6: ("response", None)}
    for i, text in {**html, None: "no id"}.items():
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert got[i].payload == (data.decode() if got[i].record_type == "response" else None)
    assert warc.read_archive(warc.write_archive(pages.where("false"), str(tmp_path / "none"))).collect() == []


def test_mix_takes_each_source_to_its_target(docs, none):
    rows = mixing.words_taken(docs, weights=(5, 2, 1), most=3).collect()
    source = {row[0]: row[2] for row in ROWS}
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(TEXT[r.doc_id].encode().split()) and r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.words_taken(docs, weights=(5, 2, 1), most=3).collect()))
    assert mixing.words_taken(none).collect() == []
    assert mixing.mix_targets({"a": 10, "b": 100, None: 100}, [5, 2, 1], 3) == {"a": 30.0, "b": 120.0, None: 60.0}


def test_slots_interleave_sources_evenly(spark):
    rows = mixing.source_schedule(spark, [40, 16, 8], 6).collect()
    assert sorted(r.slot for r in rows) == list(range(64))
    for k, quota in enumerate([40, 16, 8]):
        own = sorted((r.slot, r["rank"]) for r in rows if r.source_no == k)
        assert [rank for _, rank in own] == list(range(quota))
        assert all(abs(sum(s < end for s, _ in own) - quota * end / 64) <= 3 for end in range(64))


def test_exact_duplicates_ignore_white_space(docs, none):
    groups = defaultdict(list)
    for i, text in TEXT.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    assert exact_dedup.exact_duplicates(none).collect() == []


def test_chunks_cover_any_bytes():
    for data in (b"", b"a" * 200_000, np.random.default_rng(2).bytes(100_000)):
        ends = exact_dedup.chunk_ends(data)
        assert ends[-1] == len(data) and ends == sorted(set(ends))
        assert max(np.diff([0, *ends])) <= exact_dedup.MOST
    tail = np.random.default_rng(2).bytes(60_000)
    shared = {tail[a:b] for a, b in zip([0, *exact_dedup.chunk_ends(tail)], exact_dedup.chunk_ends(tail))}
    moved = b"new start" + tail
    assert len(shared & {moved[a:b] for a, b in zip([0, *exact_dedup.chunk_ends(moved)], exact_dedup.chunk_ends(moved))}) > len(shared) / 2

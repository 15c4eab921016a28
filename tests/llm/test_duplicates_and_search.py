"""Deduplication, search, decontamination and encoding against brute force on small rows built here."""

import os
import uuid

import numpy as np
import pytest

from cardledger.llm import bpe, decontamination, graph, jaccard_join, line_dedup, neighbours


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def brute_groups(rows, percent, k):
    sets = {i: shingles(text, k) for i, text in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("percent", "k"), [(85, 4), (80, 5)])
def test_groups_equal_brute_force(spark, percent, k):
    rng = np.random.default_rng(percent)
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one two"), (4, "One  TWO"), (5, "one")]
    for length in (8, 15, 30, 60, 150, 400):
        base = [f"w{i}" for i in rng.integers(0, 500, length)]
        for copy in range(9):
            words = base.copy()
            for place in rng.integers(0, length, copy * length // 120 + copy % 2):
                words[place] = f"n{rng.integers(0, 99)}"
            rows.append((len(rows), " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    linked = jaccard_join.link_documents(frame, percent, k).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in linked} == brute_groups(rows, percent, k)
    sets = {i: shingles(text, k) for i, text in rows}
    similar = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    assert {r.doc_id: r.n_links for r in linked} == {i: sum(i != j and bool(similar(sets[i], sets[j])) for j in sets) for i in sets}


def test_groups_of_rows_without_id_and_of_no_rows(spark):
    frame = spark.createDataFrame([(7, "a b c d e f"), (None, "a b c d e f"), (None, "z"), (9, "A b c d e f")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in jaccard_join.link_documents(frame).collect()), key=str)
    assert found == [(7, 7), (9, 7), (None, 7), (None, None)]
    assert jaccard_join.link_documents(frame.limit(0)).count() == 0
    assert jaccard_join.keep_one_per_group(frame).count() == 3


def test_each_text_yields_its_keys_once(spark, scratch, monkeypatch):
    derive = jaccard_join._keys

    def counted(percent, words):
        def run(batches):
            def noted():
                for batch in batches:
                    with open(os.path.join(scratch, uuid.uuid4().hex), "w") as note:
                        note.write(str(batch.num_rows))
                    yield batch

            yield from derive(percent, words)(noted())

        return run

    monkeypatch.setattr(jaccard_join, "_keys", counted)
    rows = [(i, f"a b c d e f g{i // 2}") for i in range(10)]
    assert jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).count() == 10
    assert sum(int(open(os.path.join(scratch, name)).read()) for name in os.listdir(scratch)) == 10


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 31)}, **{i: 100 for i in range(101, 140)}}


def test_shared_lines_stay_once(spark):
    rows = [(i, f"own {i}\n All rights reserved.\n\nbody {i}", f"site{i % 12}") for i in range(24)]
    rows += [(50, "few", "a"), (51, "few", "b"), (52, None, None), (53, "", "c")]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, line int")
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(frame, min_sites=12).collect()}
    assert found[0].text == rows[0][1] and found[5].text == "own 5\n\nbody 5"
    assert [found[i].removed_lines for i in (0, 5, 50, 52, 53)] == [0, 1, 0, 0, 0]
    assert found[52].text is None and found[51].text == "few" and found[5].line == 5
    assert line_dedup.remove_boilerplate(frame, min_sites=13).filter("removed_lines > 0").count() == 0


def test_leaks_exact_and_edited(spark):
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    items = [[word() for _ in range(40)] for _ in range(5)]
    edited = [w if i % 9 else "other" for i, w in enumerate(items[1])]
    noise = lambda n: [word() for _ in range(n)]
    texts = [" ".join([*noise(50), *items[0], *noise(9)]), " ".join([*noise(20), *edited]), " ".join(noise(300)), None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (9, None), (10, "a")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(frame, bench).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert (found[0, 0].score, found[0, 0].first_word, found[0, 0].last_word) == (1.0, 50, 89)
    assert 0.6 < found[1, 1].score < 1
    assert decontamination.leaks(frame, bench.limit(0)).count() == 0


def test_shared_lines_of_few_sources(spark):
    long = " ".join(f"word{i}" for i in range(50))
    rows = [(i, f"own {i}\n{long if i < 3 else i}\n{'All rights reserved.' if i > 3 else i}\n{'rare' if i < 3 else i}", f"site{i}") for i in range(8)]
    found = {r.doc_id: r.removed_lines for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 0, 4: 0, 5: 1, 6: 1, 7: 1}


@pytest.mark.parametrize(("copies", "others"), [(9, 0), (1000, 1)])
def test_edited_leaks_in_many_documents(spark, copies, others):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    item = [word() for _ in range(40)]
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    otherwise = [w if i % 7 else "else" for i, w in enumerate(item)]
    texts = [" ".join([word(), *edited, word()]) for _ in range(copies)] + [" ".join(otherwise)] * others + [" ".join(item[:3])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.leaks(frame, bench).collect()} == set(range(copies + others))


def test_alignment_equals_plain_dynamic_programming():
    rng = np.random.default_rng(4)
    for _ in range(30):
        a, b = rng.integers(0, 6, 12), rng.integers(0, 6, 20)
        table = np.zeros((len(b) + 1, len(a) + 1))
        for i in range(len(b)):
            for j in range(len(a)):
                same = decontamination.MATCH if a[j] == b[i] else decontamination.MISMATCH
                table[i + 1, j + 1] = max(0, table[i, j] + same, table[i, j + 1] + decontamination.GAP, table[i + 1, j] + decontamination.GAP)
        assert decontamination.align(a, b)[0] == table.max() / 24


def test_neighbours_found_by_exact_score(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8)).round(3)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.filter("vec_id % 20 = 0"), k=20).collect()
    hits = 0
    for query in range(0, 900, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 21))
        exact = sorted((-(vectors[i] * vectors[query]).sum(), i) for i in range(900) if i != query)[:20]
        hits += len({i for _, i in exact} & {i for _, i, _ in own})
    assert hits >= 0.9 * 45 * 20 and len(found) == 45 * 20


def test_tokens_decode_to_their_text(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["It's 3 o'clock,  nächste\n\nWoche \U0001f600", None, "", "word and " * 30_000, "x" * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_documents(frame, ranks)
    decoded = {r.doc_id: bytes(r.text).decode() for r in bpe.decode_documents(encoded, ranks).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(texts)}
    encoding = bpe.load_encoding(ranks)
    assert bpe.encode(encoding, texts[3]) == encoding.encode_ordinary(texts[3])


def test_a_crowd_of_edited_copies_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", 20)
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words = base.copy()
        for place in rng.integers(0, 120, rng.integers(0, 4)):
            words[place] = f"n{rng.integers(0, 10**6)}"
        rows.append((i, " ".join(words)))
    sets = {i: shingles(text, 5) for i, text in rows}
    near = {i: sum(i != j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) for j in sets) for i in sets}
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == near
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 80, 5)


def test_a_long_quotation_from_a_longer_item_is_a_leak(spark):
    words = [f"word{i}" for i in range(200)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = ["own text " * 40 + " ".join(words[70:130]) + " and on", "own text " * 40 + " ".join(words[70:100]) + " and on"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.first_word, r.last_word) for r in decontamination.leaks(rows, benchmark).collect()] == [(0, 80, 139)]


@pytest.mark.parametrize("count", [2, 15, 30, 60])
def test_small_tables_give_every_neighbour_due(spark, count):
    rng = np.random.default_rng(count)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(count - 1)]
    rows.append((count, rows[0][1]))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame, k=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [min(20, count - 1)] * count if count > 1 else not found


def test_lines_on_few_of_many_sources_go_whatever_the_columns_are_called(spark):
    rows = [(i, f"own {i}\nSubscribe to our letter", f"site{i % 20}" if i >= 5 else f"site{i}", "a", "b", 7) for i in range(5)]
    rows += [(i, f"own {i}", f"site{i}", "a", "b", 7) for i in range(5, 20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, hit_lines string, whole_text string, removed_lines int")
    found = line_dedup.remove_boilerplate(frame)
    assert found.columns == ["doc_id", "text", "source", "hit_lines", "whole_text", "removed_lines"]
    assert {r.doc_id: (r.text, r.hit_lines, r.removed_lines) for r in found.collect() if r.doc_id < 6} == {
        0: (rows[0][1], "a", 0), **{i: (f"own {i}", "a", 1) for i in range(1, 5)}, 5: ("own 5", "a", 0),
    }

"""Packing, repeated words and ranked search against brute force. All texts are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardledger.llm import jobs, packing, ranked_search, repetitions

ODD = [None, "", " ", "a  b", "\n\t x<|endoftext|>y é ́a \x1c\x85z q's THE Σας İ", "ñ" * 5000, "Ñandú,, l'eau ÀÉ!? ÿ. ß; naïve.@[]\n$(x) o' a,́"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)


def test_packed_tokens_are_those_of_the_tokenizer(spark, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    plain.encode_special_tokens = True
    rows = [*enumerate(ODD), (3, "a  b"), (None, "stone and river " * 60)]
    cut = packing.cut_documents(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int"), tokenizer_file, capacity=32)
    found = packing.pack_pieces(cut, capacity=32).collect()
    expected = Counter()
    for i, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        for at in range(0, len(ids), 32):
            part = ids[at : at + 32]
            expected[i, at // 32, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), tuple(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in found) == expected
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.offset + r.length))
    for spans in map(sorted, places.values()):
        assert spans[0][0] == 0 and spans[-1][1] <= 32 and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
    assert packing.pack_pieces(cut.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [[], [10], [1] * 25, [4] * 9, [6, 5, 5, 4, 4, 3, 3], [7, 7, 7, 3, 3, 2]])
def test_few_bins_and_none_too_full(lengths):
    bins = packing.pack(np.array(lengths, np.int64), 10)
    assert (np.bincount(bins, lengths, 1) <= 10).all() and len(set(bins.tolist())) == -(-sum(lengths) // 10) + (lengths == [4] * 9)


def test_the_local_search_empties_bins_that_best_fit_leaves():
    lengths = np.random.default_rng(0).integers(250, 450, 600)
    first, searched = packing.best_fit(lengths, 1000), packing.pack(lengths, 1000)
    assert searched.max() < first.max() and np.bincount(searched, lengths).max() <= 1000
    with pytest.raises(ValueError):
        packing.pack(np.array([1001]), 1000)


def runs_by_hand(words):
    """Every maximal stretch with each period; of several periods of one stretch the smallest."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(12, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


def test_repeated_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repetitions, "TILE", 64)  # so that runs reach over tiles
    draw, texts = random.Random(2), [["x"] * 400, list("ab" * 6), list("ab" * 5), ["A", "a"] * 3 + ["a"] * 9]
    for kind in range(60):
        words = [draw.choice("ab" if kind % 2 else "abcdefgh") for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(words))
            words[at:at] = (words[at : at + draw.randint(1, 30)] or ["x"]) * draw.randint(2, 9)
        texts.append(words)
    thue, fibonacci = "a", ["a", "ab"]
    while len(thue) < 300:
        thue += thue.translate({97: 98, 98: 97})
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [list(thue), list(fibonacci[-1])]
    rows = [*((i, "\t ".join(words)) for i, words in enumerate(texts)), (0, "x " * 20), (None, "y " * 20), (900, None), (901, "")]
    found = repetitions.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    result = lambda text: (tuple(runs_by_hand((text or "").split())), " ".join(kept((text or "").split())))
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == Counter((i, *result(text)) for i, text in rows)


def kept(words):
    dropped = {i for start, length, period in runs_by_hand(words) for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in dropped]


def test_the_longest_run_is_described(spark):
    rows = [(1, "go " + "a b " * 7 + "then " + "c d e " * 5), (2, "no runs")]
    one, two = repetitions.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 16, 15, 3, 5000) and tuple(two)[:6] == (2, 0, None, None, None, None)


def ranked_by_hand(documents, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in set(terms(text))}
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0]), 1) if rank <= k]
    return sorted(out)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", 2000)  # many small batches, so that bounds prune
    rng = np.random.default_rng(6)
    word = lambda: f"W{int(rng.zipf(1.3)) % 400}"
    documents = [(i, " ".join(word() for _ in range(rng.integers(1, 80)))) for i in range(400)]
    documents += [(1000 + i, documents[7][1]) for i in range(12)] + [(2000, None), (2001, ""), (2002, "--- é É w3")]
    items = [(i, ", ".join(word() for _ in range(rng.integers(1, 15)))) for i in range(40)] + [(50, None), (51, "?"), (52, documents[7][1]), (53, "É nothing")]
    frames = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search(*frames, k=10)
    assert sorted(tuple(r) for r in found.collect()) == ranked_by_hand(documents, items, 10)
    assert ranked_search.search(frames[0], frames[1].limit(0)).count() == ranked_search.search(frames[0].limit(0), frames[1]).count() == 0

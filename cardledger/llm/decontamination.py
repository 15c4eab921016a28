"""Benchmark passages in training texts, also where they were edited or paraphrased.

All three-word sequences of the benchmark items are seeds, however often they occur, so that an item that leaked into very
many texts is found in each. Texts that share seeds with an item are aligned with it by the Smith-Waterman method over words,
and the alignment's share of a full match is the score. Everyday phrases cost little: passages with too few of an item's
words to reach the least score are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import mix, pieces, word_hashes

GRAM = 3
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.5
# Longer items are scored as if they had so many words: half of that, word by word, is a quotation in an item of any length.
FULL_WORDS = 100
BLOCK_BYTES = 8_000_000
BITS = 22


def grams(words: np.ndarray) -> np.ndarray:
    """A hash of each run of GRAM words."""
    n = max(len(words) - GRAM + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(GRAM):
        total = mix(total + words[i : i + n])
    return total


class Items:
    """The word hashes of benchmark items, and where each of their distinct word sequences occurs in them."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        hashes, firsts = word_hashes(pa.array(texts, pa.string()), bare=True)
        self.ids, self.words = ids, [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        sequences = [grams(w) for w in self.words]
        joined = np.concatenate([*sequences, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.seeds, self.firsts = np.unique(joined[order], return_index=True)
        self.firsts = np.append(self.firsts, len(joined))
        self.item = np.repeat(np.arange(len(ids)), [len(s) for s in sequences])[order]
        self.place = np.concatenate([*(np.arange(len(s)) for s in sequences), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.near = np.zeros(1 << BITS, bool)
        self.near[(self.seeds >> np.uint64(64 - BITS)).astype(np.int64)] = True

    def hits(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the sequences that are seeds, and which seeds they are."""
        at = np.flatnonzero(self.near[(sequences >> np.uint64(64 - BITS)).astype(np.int64)])
        if not len(at) or not len(self.seeds):
            return at[:0], at[:0]
        seed = np.searchsorted(self.seeds, sequences[at]).clip(0, len(self.seeds) - 1)
        same = self.seeds[seed] == sequences[at]
        return at[same], seed[same]


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment: its share of the score of a full match (of FULL_WORDS at most), and its first and last word in the text."""
    n = len(item)
    steps = np.arange(n + 1) * GAP
    row, since = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    best, first, last = 0.0, 0, 0
    for i, word in enumerate(text):
        straight = row[:-1] + np.where(item == word, MATCH, MISMATCH)
        from_straight = np.where(row[:-1] > 0, since[:-1], i)
        down = row[1:] + GAP
        new = np.zeros(n + 1)
        new[1:] = np.maximum(np.maximum(straight, down), 0)
        begun = np.full(n + 1, i + 1)
        begun[1:] = np.where(straight >= down, from_straight, since[1:])
        along = np.maximum.accumulate(new - steps) + steps
        source = np.maximum.accumulate(np.where(new >= along, np.arange(n + 1), 0))
        row, since = along, begun[source]
        top = int(row.argmax())
        if row[top] > best:
            best, first, last = row[top], int(since[top]), i
    return min(1.0, best / (MATCH * min(max(n, 1), FULL_WORDS))), first, last


def _matches(items: Items, words: np.ndarray, at: np.ndarray, seed: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
    """For each item aligned with a text: item, score and the first and last word of its best passage."""
    counts = items.firsts[seed + 1] - items.firsts[seed]
    place = np.repeat(items.firsts[seed] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    item, start, at = items.item[place], np.repeat(at, counts) - items.place[place], np.repeat(at, counts)
    order = np.lexsort((at, item))
    item, start, at = item[order], start[order], at[order]
    length = items.lengths[item]
    # Hits of an item no further apart than its length belong together.
    first = np.flatnonzero(np.concatenate(([True], (np.diff(item) != 0) | (np.diff(at) > length[1:]))))
    end = np.append(first[1:], len(item))
    found: dict[int, tuple[float, int, int]] = {}
    for a, b in zip(first.tolist(), end.tolist(), strict=True):
        own, n, best = items.words[item[a]], int(length[a]), found.get(int(item[a]), (0.0, 0, 0))
        if best[0] == 1:
            continue
        begins = np.unique(start[a:b])
        whole = next((i for i in begins if i >= 0 and np.array_equal(words[i : i + n], own)), None)
        if whole is not None:
            found[int(item[a])] = (1.0, int(whole), int(whole) + n - 1)
            continue
        low = max(0, int(max(begins[0], at[a] - n)) - n // 4)
        high = int(min(begins[-1] + n, at[b - 1] + GRAM + n)) + n // 4
        passage = words[low:high]
        if min(np.isin(own, passage).sum(), np.isin(passage, own).sum()) >= LEAST_SCORE * min(n, FULL_WORDS):
            score, begin, last = align(own, passage)
            found[int(item[a])] = max(best, (score, low + begin, low + last))
    for one, best in found.items():
        if best[0] >= LEAST_SCORE:
            yield one, *best


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``documents`` (doc_id, text): doc_id, item_id, score, first_word, last_word.

    One row for each document and item whose alignment reaches LEAST_SCORE of a full match, or of FULL_WORDS of a longer item, with the place of the best
    passage among the document's words. Null and empty texts, and items of fewer than GRAM words, match nothing. The
    benchmark is a set of queries: it is taken in blocks of BLOCK_BYTES of text, each held by every task in turn.
    """
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = documents.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        rows.sort(key=lambda row: (row.item_id is None, row.item_id, row.text))
        found = found.unionByName(_block_leaks(texts, Items([r.item_id for r in rows], [r.text for r in rows]), schema))
    return found


def _block_leaks(texts: DataFrame, items: Items, schema: str) -> DataFrame:
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows in pieces(batch.column(1)):
                ids = batch.column(0).slice(rows.start, rows.stop - rows.start)
                words, firsts = word_hashes(batch.column(1).slice(rows.start, rows.stop - rows.start), bare=True)
                at, seed = items.hits(grams(words))
                text = np.searchsorted(firsts, at, "right") - 1
                inside = at + GRAM <= firsts[text + 1]
                at, seed, text = at[inside], seed[inside], text[inside]
                for hit in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1) if len(text) else []:
                    first, end = firsts[text[hit[0]]], firsts[text[hit[0]] + 1]
                    for item, *best in _matches(items, words[first:end], at[hit] - first, seed[hit]):
                        found.append((ids[int(text[hit[0]])].as_py(), items.ids[item], *best))
            columns = list(zip(*found, strict=True)) if found else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "score", "first_word", "last_word"])

    return texts.mapInArrow(matched, schema)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    held = leaks(documents, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return documents.join(held, documents["doc_id"] == held["leaked_id"], "left_anti")

"""The best documents for each of many queries by weighted terms, found by descending two trees at once.

One tree groups the queries and the other the documents at hand. Each node holds, for each term, the most that any of its
members has. A pair of nodes can't score more than the sum over terms of these products, so when that stays below the
weakest k-th score among the node's queries, no pair inside needs a look. All scores are whole numbers and no bound is
rounded, so the result is exact.

Every task keeps the k best documents of each query for its part of the corpus, and these lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.words import pieces, word_hashes

# Queries held by every task at once, in bytes of text; more are searched in further passes.
PASS_BYTES = 8_000_000
# Queries that share a tree, and cells of the documents' table of terms for one tree.
TREE_ITEMS = 512
CELLS = 1 << 22
BRANCH = 8
PRODUCTS = 1 << 22
MERGE_PARTS = 64


class Level(NamedTuple):
    """Nodes of a query tree as rows of a sparse table: the terms of node i stand from firsts[i] to firsts[i + 1]."""

    firsts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _level(node: np.ndarray, terms: np.ndarray, weights: np.ndarray, count: int) -> Level:
    """Nodes that hold, for each of their terms, the largest weight given."""
    order = np.lexsort((-weights, terms, node))
    node, terms, weights = node[order], terms[order], weights[order]
    first = np.concatenate(([True], (np.diff(node) != 0) | (np.diff(terms) != 0))) if len(node) else np.zeros(0, bool)
    return Level(np.searchsorted(node[first], np.arange(count + 1)), terms[first], weights[first])


class Items:
    """Queries with their terms, a tree over them, and the best documents found for each so far."""

    def __init__(self, numbers: np.ndarray, item: np.ndarray, hashes: np.ndarray, weights: np.ndarray, k: int) -> None:
        """``item`` (an index into ``numbers``), ``hashes`` and ``weights`` describe one term of one query each."""
        self.vocabulary, terms = np.unique(hashes, return_inverse=True)
        # Queries that share their heaviest term stand side by side, so that the nodes above them stay tight.
        heaviest = np.full(len(numbers), -1)
        order = np.argsort(weights, kind="stable")
        heaviest[item[order]] = terms[order]
        place = np.empty(len(numbers), np.int64)
        place[np.argsort(heaviest, kind="stable")] = np.arange(len(numbers))
        self.numbers = numbers[np.argsort(place)]
        self.levels, node, count = [], place[item], len(numbers)
        while True:
            self.levels.append(_level(node, terms, weights, count))
            if count == 1:
                break
            node, count = node // BRANCH, -(-count // BRANCH)
        self.scores = np.zeros((len(numbers), k), np.int64)
        self.documents = np.full((len(numbers), k), np.iinfo(np.int64).max)

    def batch_documents(self) -> int:
        return max(BRANCH, CELLS // max(1, len(self.vocabulary)))

    def _weakest(self) -> list[np.ndarray]:
        """For each node the least k-th score of its queries, one at least."""
        weakest = [np.maximum(self.scores[:, -1], 1)]
        for level in self.levels[1:]:
            below, count = weakest[-1], len(level.firsts) - 1
            padded = np.full(count * BRANCH, np.iinfo(np.int64).max)
            padded[: len(below)] = below
            weakest.append(padded.reshape(count, BRANCH).min(1))
        return weakest

    def search(self, ids: np.ndarray, document: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Take in documents ``ids``, each described by entries of ``document`` (an index), ``terms`` and ``values``."""
        if not len(document):
            return
        # Documents are grouped by the term that counts most in them.
        rarest = np.full(len(ids), -1)
        order = np.argsort(values, kind="stable")
        rarest[document[order]] = terms[order]
        ranked = np.argsort(rarest, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[ranked] = np.arange(len(ids))
        table = np.zeros((len(ids), len(self.vocabulary)), np.int32)
        table[place[document], terms] = values
        trees = [table]
        while len(trees[-1]) > 1:
            below = trees[-1]
            whole = np.zeros((-(-len(below) // BRANCH) * BRANCH, below.shape[1]), np.int32)
            whole[: len(below)] = below
            trees.append(whole.reshape(-1, BRANCH, below.shape[1]).max(1))
        weakest = self._weakest()
        up, over = len(self.levels) - 1, len(trees) - 1
        item, node = np.zeros(1, np.int64), np.zeros(1, np.int64)
        while True:
            bounds = self._bounds(self.levels[up], trees[over], item, node)
            keep = bounds >= weakest[up][item]
            item, node, bounds = item[keep], node[keep], bounds[keep]
            if up == over == 0 or not len(item):
                break
            if up:
                up -= 1
                item, node = self._children(item, node, len(self.levels[up].firsts) - 1)
            if over:
                over -= 1
                node, item = self._children(node, item, len(trees[over]))
        if len(item):
            self._keep(item, ids[ranked[node]], bounds)

    @staticmethod
    def _children(parents: np.ndarray, others: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        below = (parents[:, None] * BRANCH + np.arange(BRANCH)).ravel()
        there = below < count
        return below[there], np.repeat(others, BRANCH)[there]

    @staticmethod
    def _bounds(level: Level, table: np.ndarray, item: np.ndarray, node: np.ndarray) -> np.ndarray:
        """For each pair of nodes the sum over terms of weight times value."""
        sizes = level.firsts[item + 1] - level.firsts[item]
        out, ends = np.zeros(len(item), np.int64), np.cumsum(sizes)
        at = 0
        while at < len(item):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PRODUCTS, "right")))
            size = sizes[at:stop]
            first = np.cumsum(size) - size
            place = np.arange(size.sum()) + np.repeat(level.firsts[item[at:stop]] - first, size)
            products = level.weights[place] * table[np.repeat(node[at:stop], size), level.terms[place]]
            sums = np.concatenate(([0], np.cumsum(products)))
            out[at:stop] = sums[first + size] - sums[first]
            at = stop
        return out

    def _keep(self, item: np.ndarray, document: np.ndarray, score: np.ndarray) -> None:
        """Merge found documents into the best of their queries; equal scores go by document."""
        order = np.argsort(item, kind="stable")
        item, document, score = item[order], document[order], score[order]
        k = self.scores.shape[1]
        for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(item)) + 1):
            own = item[part[0]]
            scores = np.concatenate((self.scores[own], score[part]))
            documents = np.concatenate((self.documents[own], document[part]))
            best = np.lexsort((documents, -scores))[:k]
            self.scores[own], self.documents[own] = scores[best], documents[best]


def _occurrences(vocabulary: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which term of ``vocabulary`` how often: text, term, count."""
    if not len(vocabulary):
        return (np.zeros(0, np.int64),) * 3
    term = np.searchsorted(vocabulary, hashes).clip(0, len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[term] == hashes)
    text = np.searchsorted(firsts, at, "right") - 1
    pairs, counts = np.unique(text * len(vocabulary) + term[at], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


def _statistics(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each term of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for rows in pieces(batch.column(0)):
                hashes, firsts = word_hashes(batch.column(0).slice(rows.start, rows.stop - rows.start), bare=True)
                held += np.bincount(_occurrences(vocabulary, hashes, firsts)[1], minlength=len(vocabulary))
                documents, terms = documents + int(np.count_nonzero(np.diff(firsts))), terms + len(hashes)
        some = np.flatnonzero(held)
        columns = [np.concatenate(([-2, -1], some)), np.concatenate(([documents, terms], held[some]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "n"])

    totals = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(len(vocabulary), np.int64)
    found = {row.term: row.n for row in totals}
    for term, n in found.items():
        if term >= 0:
            held[term] = n
    return found.get(-2, 0), found.get(-1, 0), held


def length_factor(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """50 for the shortest documents, 100 for those of average length, and more beyond."""
    exact = lengths.astype(object) if int(lengths.max(initial=0)) * documents * 50 >= 1 << 63 else lengths
    return (50 + (50 * exact * documents) // max(terms, 1)).astype(np.int64)


def _search_pass(texts: DataFrame, queries: list[str], k: int) -> DataFrame:
    """The k best of each task for each query, by its place in ``queries``: query, doc_id, score."""
    hashes, firsts = word_hashes(pa.array(queries, pa.string()), bare=True)
    vocabulary = np.unique(hashes)
    item, term, _ = _occurrences(vocabulary, hashes, firsts)
    documents, terms, held = _statistics(texts, vocabulary)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = []
        for at in range(0, len(queries), TREE_ITEMS):
            own = (item >= at) & (item < at + TREE_ITEMS)
            numbers = np.arange(at, min(at + TREE_ITEMS, len(queries)))
            if own.any():
                trees.append(Items(numbers, item[own] - at, vocabulary[term[own]], weights[term[own]], k))
        for batch in batches:
            for rows in pieces(batch.column(1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, (found, starts) = part.column(0).to_numpy(), word_hashes(part.column(1), bare=True)
                factor = length_factor(np.diff(starts), documents, terms)
                for tree in trees:
                    for low in range(0, len(ids), tree.batch_documents()):
                        high = min(low + tree.batch_documents(), len(ids))
                        text, own_term, count = _occurrences(tree.vocabulary, found[starts[low] : starts[high]], starts[low : high + 1] - starts[low])
                        values = 1_000_000_000 * count // (1000 * count + 20 * factor[low + text])
                        tree.search(ids[low:high], text, own_term, values)
        for tree in trees:
            row, column = np.nonzero(tree.scores)
            columns = [tree.numbers[row], tree.documents[row, column], tree.scores[row, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return texts.filter("doc_id IS NOT NULL").mapInArrow(search, "query long, doc_id long, score long")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best of ``documents`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A term weighs the more the fewer
    documents hold it, and counts the more the more often it stands in a document and the shorter that is. Ranks begin at
    1, equal scores go by ascending doc_id, and documents without a common term aren't listed. Null and empty texts have
    no terms. Documents without an id count in the statistics only. Repeated documents are ranked each, repeated items
    once, and an item_id with several texts is several items.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text IS NOT NULL")
    queries = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text IS NOT NULL").distinct()
    passes = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    spark = documents.sparkSession
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(passes):
        rows = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        rows.sort(key=lambda row: (row.item_id is None, row.item_id, row.text))
        found = _search_pass(texts, [row.text for row in rows], k)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "query long, item_id long")
        # Each task sends k rows for each query: parts of these are merged first, so that no task gets all of a query's.
        found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS)))
        best = _best(_best(found, ["query", "part"], k), ["query"], k)
        ranked = ranked.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked

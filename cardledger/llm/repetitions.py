"""Runs of words that repeat with some period, as stuck generators and copied menus leave them, and texts without them.

Periods are taken by octaves. For each octave a document is cut into tiles of a few periods' length that overlap by more
than a run needs to show, and each tile is solved on its own: boundaries stand so close that every run crosses one, and the
Z-function at a boundary, to the right and to the left, tells for each period how far the words agree with those one period
on. Fragments of runs that tiles cut apart are then brought together by document and period, and those that overlap by a
period or more are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tables import BROADCAST_ROWS
from cardledger.llm.words import pieces, word_hashes
from cardledger.session import materialize

LEAST_LENGTH = 12
TILE = 4096
PAIRS = 1 << 20
# Two moduli and a base for fingerprints of word sequences; products of two residues fit 62 bits.
_MODULI = (2_147_483_629, 2_147_483_587)
_BASE = 1_000_003


class Fingerprints:
    """Compares stretches of words by sums that need not read them."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums, self.powers = [], []
        for modulus in _MODULI:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * (int(powers[-1]) * _BASE % modulus) % modulus))
            terms = (words % np.uint64(modulus)).astype(np.int64) * powers[: len(words)] % modulus
            self.sums.append(np.concatenate(([0], np.cumsum(terms) % modulus)))
            self.powers.append(powers)

    def same(self, start: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` equal those ``shift`` further on, for ``length`` words."""
        equal = np.ones(len(start), bool)
        for modulus, sums, powers in zip(_MODULI, self.sums, self.powers, strict=True):
            here, there = sums[start + length] - sums[start], sums[start + shift + length] - sums[start + shift]
            equal &= (here * powers[shift] - there) % modulus == 0
        return equal

    def reach(self, start: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``start`` (or before it, with ``back``) equal those ``shift`` further on, up to ``most``."""
        found = np.zeros(len(start), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            more = np.flatnonzero(found + step <= most)
            begin = start[more] - found[more] - step if back else start[more] + found[more]
            found[more[self.same(begin, shift[more], np.full(len(more), step))]] += step
        return found


_factors = np.zeros(2, np.int64)


def _least_factor(numbers: np.ndarray) -> np.ndarray:
    """The least prime factor of each number, 1 for 1."""
    global _factors
    top = int(numbers.max(initial=1))
    if top >= len(_factors):
        table = np.arange(max(2 * top, 1 << 12))
        for prime in range(2, int(len(table) ** 0.5) + 1):
            if table[prime] == prime:
                multiples = table[prime * prime :: prime]
                multiples[multiples == np.arange(prime * prime, len(table), prime)] = prime
        _factors = table
    return _factors[numbers]


def _is_smallest(prints: Fingerprints, start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether no part of a run's period is a period as well."""
    smallest, rest = np.ones(len(period), bool), period.copy()
    while (rest > 1).any():
        prime = _least_factor(np.maximum(rest, 1))
        part = np.where(rest > 1, period // np.maximum(prime, 1), 0)
        check = np.flatnonzero(rest > 1)
        smallest[check] &= ~prints.same(start[check], part[check], (stop - start - part)[check])
        rest //= np.maximum(prime, 1)
    return smallest


def tiles(firsts: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of the tiles of all documents that are long enough for a run of ``octave`` words a period or more.

    ``firsts`` says where each document begins, with the end last. A tile shares its last words with the next, more than
    twice the octave's longest period.
    """
    begins, sizes = firsts[:-1], np.diff(firsts)
    long = sizes >= max(LEAST_LENGTH, 2 * octave)
    begins, sizes = begins[long], sizes[long]
    length, shared = max(TILE, 16 * octave), max(4 * octave, 2 * LEAST_LENGTH)
    counts = 1 + np.maximum(0, -(-(sizes - length) // (length - shared)))
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(begins, counts) + place * (length - shared)
    return start, np.minimum(start + length, np.repeat(begins + sizes, counts))


def solve(words: np.ndarray, prints: Fingerprints, start: np.ndarray, stop: np.ndarray, octave: int) -> Iterator[np.ndarray]:
    """The runs in each tile whose smallest period is from ``octave`` to below twice that, as rows of start, stop, period.

    A run agrees with itself one period on for at least so many words in a row; boundaries stand no further apart.
    """
    apart = min(max(p, LEAST_LENGTH - p) for p in range(octave, 2 * octave))
    counts = -(-(stop - start - octave) // apart)
    tile = np.repeat(np.arange(len(start)), counts)
    bounds = start[tile] + (np.arange(len(tile)) - np.repeat(np.cumsum(counts) - counts, counts)) * apart
    wide = min(octave, PAIRS)
    for low in range(octave, 2 * octave, wide):
        periods = np.arange(low, min(low + wide, 2 * octave))
        for at in range(0, len(bounds), max(1, PAIRS // wide)):
            here, own = bounds[at : at + max(1, PAIRS // wide)], tile[at : at + max(1, PAIRS // wide)]
            there = here[:, None] + periods
            inside = there < stop[own][:, None]
            row, column = np.nonzero((words[np.where(inside, there, 0)] == words[here][:, None]) & inside)
            begin, end, period, boundary = start[own[row]], stop[own[row]], periods[column], here[row]
            ahead = prints.reach(boundary, period, end - boundary - period)
            behind = prints.reach(boundary, period, np.minimum(boundary - begin, apart), back=True)
            # Only the first boundary in a run reports it.
            run = (behind < apart) & (ahead + behind >= np.maximum(period, LEAST_LENGTH - period))
            first, last, period = (boundary - behind)[run], (boundary + ahead)[run] + period[run], period[run]
            smallest = _is_smallest(prints, first, last, period)
            yield np.stack((first, last, period), 1)[smallest]


def fragments(texts: pa.Array) -> np.ndarray:
    """Runs in the tiles of all texts: rows of text number, start, stop and period, in words of that text."""
    words, firsts = word_hashes(texts, cased=True)
    prints, octave, found = Fingerprints(words), 1, [np.zeros((0, 3), np.int64)]
    while 2 * octave <= np.diff(firsts).max(initial=0):
        found += solve(words, prints, *tiles(firsts, octave), octave)
        octave *= 2
    runs = np.concatenate(found)
    text = np.searchsorted(firsts, runs[:, 0], "right") - 1
    return np.column_stack((text, runs[:, 0] - firsts[text], runs[:, 1] - firsts[text], runs[:, 2]))


def _key() -> list[Column]:
    """What tells documents apart: equal ones have equal runs."""
    return [F.col("doc_id").alias("run_doc"), F.xxhash64("text").alias("run_text")]


def find_runs(documents: DataFrame) -> DataFrame:
    """Runs of words in ``documents`` (doc_id, text), for each distinct document with any: run_doc, run_text (its hash), runs.

    runs is an array of (start, length, period), ascending, in words. A run is a stretch of words that equal those one
    period on, that is as long as two periods and LEAST_LENGTH words at least, and that can't be extended; its period is the
    smallest. Words are what stands between spaces, tabs and line ends, compared exactly.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch.column(2)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                found = fragments(part.column(2))
                owner = pa.array(found[:, 0])
                numbers = [pa.array(np.ascontiguousarray(found[:, i])) for i in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(1).take(owner), *numbers], ["run_doc", "run_text", "start", "stop", "period"])

    keyed = documents.filter("text IS NOT NULL").select(*_key(), "text")
    found = keyed.mapInArrow(search, "run_doc long, run_text long, start long, stop long, period long").distinct()
    by_period = Window.partitionBy("run_doc", "run_text", "period").orderBy("start", "stop")
    seen = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") + F.col("period") > seen, F.lit(True))
    joined = found.withColumn("apart", apart.cast("long")).withColumn("run", F.sum("apart").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
    whole = joined.groupBy("run_doc", "run_text", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    return whole.groupBy("run_doc", "run_text").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def collapse(text: str, runs: list[dict]) -> str:
    """The words of a text joined by single spaces, without what repeats: of each run only the first period stays."""
    words = text.encode().split()
    edges = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edges[run["start"] + run["period"]] += 1
        edges[run["start"] + run["length"]] -= 1
    return b" ".join(word for word, drop in zip(words, np.cumsum(edges).tolist(), strict=False) if not drop).decode()


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id long, text string): doc_id, runs (see ``find_runs``), collapsed (see ``collapse``).

    Null and blank texts have no runs and collapse to an empty text. Repeated rows and null ids are kept.
    """

    @F.pandas_udf("string")
    def collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([None if found is None else collapse(text, found) for text, found in zip(texts, runs, strict=True)], dtype=object)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.xxhash64("text") == F.col("run_text"))
    found = materialize(find_runs(texts))
    few = (found.agg(F.sum(F.size("runs"))).first()[0] or 0) <= BROADCAST_ROWS
    rows = texts.join(F.broadcast(found) if few else found, same, "left")
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    # Only texts with runs go to Python.
    shorter = collapsed(F.when(F.col("runs").isNotNull(), F.col("text")), "runs")
    plain = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return rows.select("doc_id", F.coalesce("runs", none).alias("runs"), F.when(F.col("runs").isNull(), plain).otherwise(shorter).alias("collapsed"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its number of runs, the longest one, and digests of all runs and of what is left.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (1000 * length / period, rounded down) of the longest
    run, null without any, ties going to the first start, then the shortest period; runs_sha256 of a line
    ``start,length,period`` for each run; collapsed_sha256 of the collapsed text.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return collapse_runs(documents).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

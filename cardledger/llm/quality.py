"""Quality classifier: a byte-level convolutional network in numpy.

A text's bytes go in overlapping chunks that cover all of it. Learned filters of eight bytes slide over each chunk in
steps of four; the strongest answer of each filter in a chunk is kept, and the chunks' scores average to one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import pieces, text_bytes

CHUNK, HOP, STEP = 256, 224, 4
DEPTH, FILTERS = 8, 16
TRAINING_DOCUMENTS = 6000


@dataclass
class Network:
    """bytes: a vector for each byte; near, far: filters over the first and last four bytes; out: their weights."""

    bytes: np.ndarray
    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    base: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.bytes, self.near, self.far, self.bias, self.out, self.base]

    def answers(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded chunks and each filter's answers, by chunk and position."""
        x = self.bytes[chunks].reshape(len(chunks), CHUNK // STEP, STEP * DEPTH)
        return x, x[:, :-1] @ self.near + x[:, 1:] @ self.far

    def score(self, chunks: np.ndarray) -> np.ndarray:
        """The log odds of each chunk."""
        strongest = self.answers(chunks)[1].max(axis=1) + self.bias
        return np.maximum(strongest, 0) @ self.out + self.base


def chunk_starts(length: int) -> np.ndarray:
    return np.arange(0, max(length - (CHUNK - HOP), 1), HOP)


def cut_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The chunks that begin at ``starts``, with zeros beyond the ``ends`` of their texts."""
    places = starts[:, None] + np.arange(CHUNK)
    return np.where(places < ends[:, None], data[np.minimum(places, max(len(data) - 1, 0))], 0) if len(data) else np.zeros(places.shape, np.uint8)


def _first_network(rng: np.random.Generator) -> Network:
    table = rng.normal(0, 0.3, (256, DEPTH)).astype(np.float32)
    kinds = (str.isupper, str.islower, str.isdigit, str.isspace, lambda c: 32 < ord(c) < 127 and not c.isalnum())
    for i, kind in enumerate(kinds):
        table[[b for b in range(128) if kind(chr(b))], i] += 1
    near, far = (rng.normal(0, 0.2, (STEP * DEPTH, FILTERS)).astype(np.float32) for _ in range(2))
    return Network(table, near, far, np.zeros(FILTERS, np.float32), rng.normal(0, 0.2, FILTERS).astype(np.float32), np.zeros(1, np.float32))


def _gradients(net: Network, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean log loss; owner: which label each chunk belongs to."""
    x, y = net.answers(chunks)
    best = y.argmax(axis=1)
    top = np.take_along_axis(y, best[:, None], 1)[:, 0] + net.bias
    kept = np.maximum(top, 0)
    counts = np.bincount(owner, minlength=len(labels))
    odds = np.bincount(owner, kept @ net.out + net.base, len(labels)) / np.maximum(counts, 1)
    wrong = ((1 / (1 + np.exp(-odds)) - labels) / len(labels) / np.maximum(counts, 1))[owner].astype(np.float32)
    back = wrong[:, None] * net.out * (top > 0)
    rows = np.arange(len(chunks))[:, None]
    first, second = x[rows, best], x[rows, best + 1]
    d_near, d_far = np.einsum("nf,nfd->df", back, first), np.einsum("nf,nfd->df", back, second)
    d_bytes = np.zeros_like(net.bytes)
    for offset, weights in ((0, net.near), (STEP, net.far)):
        for i in range(STEP):
            seen = chunks[rows, best * STEP + offset + i]
            part = back[:, :, None] * weights[i * DEPTH : (i + 1) * DEPTH].T
            np.add.at(d_bytes, seen.ravel(), part.reshape(-1, DEPTH))
    return [d_bytes, d_near, d_far, back.sum(axis=0), wrong @ kept, wrong.sum(keepdims=True)]


def fit_network(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, seed: int = 7) -> Network:
    """Train on the chunks (n, CHUNK) of each text by Adam; without both labels, the network answers their share."""
    rng = np.random.default_rng(seed)
    net = _first_network(rng)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    net.base[:] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        net.out[:] = 0
        return net
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    step, total = 0, epochs * -(-len(texts) // 64)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            owner = np.repeat(np.arange(len(rows)), [len(texts[i]) for i in rows])
            step += 1
            rate = 0.01 * (1 - step / (total + 1))
            for p, (m, v), g in zip(net.parts(), moments, _gradients(net, np.concatenate([texts[i] for i in rows]), owner, labels[rows]), strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def train(documents: DataFrame, labels: DataFrame) -> Network:
    """A network from ``labels`` (doc_id, label 0 or 1) of ``documents`` (doc_id, text).

    It learns from TRAINING_DOCUMENTS labelled texts at most, the first by a hash of their id, and from all chunks of each.
    Rows with a null label are left out.
    """

    @F.pandas_udf("binary")
    def sampled(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> bytes:
            data = np.frombuffer((text or "").encode(), np.uint8)
            starts = chunk_starts(len(data))
            return cut_chunks(data, starts, np.full(len(starts), len(data))).astype(np.uint8).tobytes()

        return texts.map(of)

    chosen = labels.select("doc_id", "label").filter("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", sampled("text").alias("chunks"))
    rows = sorted(rows.collect(), key=lambda row: (row.doc_id, row.chunks))
    texts = [np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK) for row in rows]
    return fit_network(texts, np.array([row.label for row in rows], np.float64))


def _scores(net: Network, column: pa.Array) -> Iterator[float]:
    for rows in pieces(column, 1 << 20):
        data, offsets = text_bytes(column.slice(rows.start, rows.stop - rows.start))
        starts = [chunk_starts(length) for length in np.diff(offsets).tolist()]
        counts = np.array([len(s) for s in starts])
        places = np.concatenate(starts) + np.repeat(offsets[:-1], counts)
        ends = np.repeat(offsets[1:], counts)
        odds = np.concatenate([net.score(cut_chunks(data, places[i : i + 512], ends[i : i + 512])) for i in range(0, len(places), 512)])
        means = np.add.reduceat(odds, np.concatenate(([0], np.cumsum(counts)[:-1]))) / counts
        yield from (1 / (1 + np.exp(-means.astype(np.float64)))).tolist()


def probability(text: Column | str, net: Network) -> Column:
    """The probability that a text is of good quality. Null and empty texts are scored as one blank chunk."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(net, texts), pa.float64())

    return scored(text)


def score(documents: DataFrame, net: Network) -> DataFrame:
    """``documents`` (text, any others) with the probability of good quality as column score, in place of any of that name."""
    return documents.withColumn("score", probability("text", net))

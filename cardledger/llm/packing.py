"""Token sequences of a fixed size, packed from whole documents with as little room left over as possible.

Documents are cut only where they exceed a sequence. The pieces are dealt evenly into shards, and each shard is packed on
its own: best fit places the pieces, longest first, and a local search then empties bins. It takes the emptiest bin and
moves pieces to fuller ones, or exchanges one piece or two for a shorter one there. Each step increases the sum of the
squared fills, so the search ends, and what leaves the emptiest bins closes gaps elsewhere.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import pieces
from cardledger.session import materialize

END_ID = 1
CAPACITY = 4096
SHARD_PIECES = 10_000
BLOCK_BYTES = 16 << 20
KNOWN_WORDS = 600_000
# Letters that lower-casing and composing leave alone or map one to one, then marks that never join them in a token.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of texts, each word encoded once and remembered.

    The tokenizer drops white space and no token reaches over it, so the ids of a text are those of its parts between
    spaces in order. A plain word with marks after it is encoded as the word in lower case and the marks.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode plain words together: the last token of each ends a word."""
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            raw, ends = ids.tobytes(), ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            self.known.update(zip(part, [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], strict=True))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part as bytes, which join fast and spare the garbage collector."""
        words, marks, whole = [], [], set()
        for part in parts:
            plain = _PLAIN.fullmatch(part)
            words.append(plain[1].lower() if plain else "")
            marks.append(plain[2] if plain else part)
            whole.add(marks[-1])
        whole = list(whole)
        found = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        others = {text: np.array(e.ids, "<u4").tobytes() for text, e in zip(whole, found, strict=True)}
        needed = set(words) - {""}
        new = needed - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {"": b""}, needed
        self._learn(list(new))
        self.known[""] = b""
        return [self.known[word] + others[mark] for word, mark in zip(words, marks, strict=True)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        split = pc.split_pattern(spaced, " ")
        coded = pc.list_flatten(split).dictionary_encode()
        ids, codes = self._encode_parts(coded.dictionary.to_pylist()), coded.indices.to_numpy()
        ends = np.cumsum(pc.list_value_length(split).to_numpy()).tolist()
        return [b"".join(map(ids.__getitem__, codes[a:b].tolist())) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The tokens of ``documents`` (doc_id, text) in pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32, ids.

    A document's tokens end with END_ID; null and empty texts have this one only. ``start`` counts the document's tokens
    before the piece, and ids_crc32 is a checksum of the ids as little-endian 32-bit numbers. ``with_ids`` false leaves out
    the ids, where lengths are enough. ``tokenizer_file`` must be readable under the same path on every executor.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for rows in pieces(batch.column(1), BLOCK_BYTES):
                texts = encoder.encode(batch.column(1).slice(rows.start, rows.stop - rows.start))
                owner, piece, length, part = [], [], [], []
                for i, text in enumerate(texts, rows.start):
                    text += END_ID.to_bytes(4, "little")
                    for number, at in enumerate(range(0, len(text), 4 * capacity)):
                        owner.append(i)
                        piece.append(number)
                        part.append(text[at : at + 4 * capacity])
                        length.append(len(part[-1]) // 4)
                number = pa.array(piece, pa.int32())
                start = pa.array(np.array(piece, np.int64) * capacity)
                sums = pa.array(map(zlib.crc32, part), pa.int64())
                columns = [batch.column(0).take(pa.array(owner)), number, start, pa.array(length, pa.int64()), sums]
                if with_ids:
                    edges = pa.array(np.cumsum([0, *length]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(edges, pa.array(np.frombuffer(b"".join(part), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: each, longest first, goes where it leaves the least room."""
    owner = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, 0  # bit r of rooms is set if a bin has room r
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, bins = capacity, bins, bins + 1
        owner[i] = at
        with_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return owner


def _amounts(own: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity``, the most of it that one or two of a bin's pieces fill, and for each such sum its pieces."""
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    order = order[(np.arange(len(own)) < 2) | (ranked != np.roll(ranked, 2))]  # two of a length are enough
    first, second = np.triu_indices(len(order), 1)
    members = np.concatenate((np.stack((order[first], order[second]), 1), np.stack((order, np.full(len(order), -1)), 1)))
    sums = np.where(members[:, 1] >= 0, own[members[:, 0]] + own[members[:, 1]], own[members[:, 0]])
    members, sums = members[sums <= capacity], sums[sums <= capacity]
    who, most = np.full((capacity + 1, 2), -1), np.zeros(capacity + 1, np.int64)
    who[sums], most[sums] = members, sums
    return np.maximum.accumulate(most), who


def _drain(bin_: int, owner: np.ndarray, fills: np.ndarray, lengths: np.ndarray, capacity: int) -> bool:
    """Move pieces of a bin to other underfull ones, or exchange them, while the squared fill grows; true if it is empty then."""
    while fills[bin_]:
        own = np.flatnonzero(owner == bin_)
        most, who = _amounts(lengths[own], capacity)
        underfull = (fills > 0) & (fills < capacity)
        underfull[bin_] = False
        bins, others = np.flatnonzero(underfull), np.flatnonzero(underfull[owner])
        # What comes back for the pieces given: nothing, or one piece of the other bin.
        where = np.concatenate((bins, owner[others]))
        back = np.concatenate((np.zeros(len(bins), np.int64), lengths[others]))
        given = most[np.minimum(capacity - fills[where] + back, capacity)]
        shift = given - back
        gain = np.where(shift > 0, shift * (fills[where] - fills[bin_] + shift), 0)
        best = int(gain.argmax()) if len(gain) else 0
        if not len(gain) or gain[best] <= 0:
            return False
        if best >= len(bins):
            owner[others[best - len(bins)]] = bin_
        leaving = who[given[best]]
        owner[own[leaving[leaving >= 0]]] = where[best]
        fills[where[best]] += shift[best]
        fills[bin_] -= shift[best]
    return True


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece, numbered from 0; none holds over ``capacity``, and best fit and the local search make them few.

    The search ends when no bin can be emptied or when fewer bins could not hold the pieces at all.
    """
    lengths = np.asarray(lengths, np.int64)
    if not len(lengths):
        return lengths
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    owner = best_fit(lengths, capacity)
    fills = np.bincount(owner, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    tried = np.zeros(len(fills), bool)
    while np.count_nonzero(fills) > least:
        left = np.flatnonzero((fills > 0) & (fills < capacity) & ~tried)
        if not len(left):
            break
        emptiest = int(left[fills[left].argmin()])
        tried[emptiest] = True
        if _drain(emptiest, owner, fills, lengths, capacity):
            tried[:] = False
    return np.unique(owner, return_inverse=True)[1]


def pack_pieces(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut`` (length, any others) with the sequence of each piece and its place there: sequence_id, offset.

    The pieces of a sequence follow one another without gaps from offset 0. Shards of about SHARD_PIECES pieces are packed
    at once, whichever documents they come from, so each may leave one sequence partly filled.
    """
    cut = materialize(cut)
    shards = max(1, round(cut.count() / SHARD_PIECES))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        sequence = pack(lengths, capacity)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first_there = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty(len(rows), np.int64)
        offset[order] = before - before[first_there]
        first = rows["shard"].to_numpy(np.int64) << 32
        return rows.drop(columns="shard").assign(sequence_id=first + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    dealt = cut.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(place, f"{schema}, sequence_id long, offset long")

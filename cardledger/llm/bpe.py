"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits just as 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+ does, with less backtracking.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECE = 1 << 16
# No match of the split pattern reaches over the start of a single space between two ASCII letters or digits.
_SAFE = re.compile(r"(?<=[A-Za-z0-9])(?= [A-Za-z0-9])")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a base64 token and its rank in each line), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Consecutive pieces of at least ``size`` characters that encode just as they do within the text."""
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= PIECE:
        return encoding.encode_ordinary(text)
    return [token for piece in safe_pieces(text) for token in encoding.encode_ordinary(piece)]


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``documents`` (text, any others) with the tokens of the text as a last column, tokens array<int>.

    A null or empty text has no tokens. Tokens that don't decode to the bytes of their text raise an error. ``rank_file``
    must be readable under the same path on every executor.
    """

    def encoded(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
        ids = encode(encoding, text)
        if encoding.decode_bytes(ids) != text.encode():
            raise ValueError(f"the ranks of {rank_file} don't cover a text that begins with {text[:40]!r}")
        return np.array(ids, np.int32)

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        found = [encoded(text.as_py() or "", encoding) for text in texts]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return documents.withColumn("tokens", tokens("text"))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``encoded`` (doc_id, tokens array<int>): doc_id, text binary, the exact bytes of the tokens."""

    @F.pandas_udf("binary")
    def raw(tokens: pd.Series) -> pd.Series:
        encoding = load_encoding(rank_file)
        return tokens.map(lambda ids: encoding.decode_bytes([] if ids is None else list(ids)))

    return encoded.select("doc_id", raw("tokens").alias("text"))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the ids as decimals joined by commas, and of the bytes that the ids decode to. Encoding and
    decoding go in one step, so that no token list leaves its task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        encoding = load_encoding(rank_file)

        decimals = [str(i) for i in range(encoding.n_vocab)]

        def of(text: str | None) -> tuple[int, str, str]:
            ids = encode(encoding, text or "")
            listed = hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode())
            return len(ids), listed.hexdigest(), hashlib.sha256(encoding.decode_bytes(ids)).hexdigest()

        return pd.DataFrame([of(text) for text in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")

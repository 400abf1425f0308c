"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens by a split pattern, and each pre-token's bytes
are merged by rank: the pair with the lowest rank first, the leftmost among
equals.  The merge order comes from a queue with one bucket of positions per
rank and a two-level bitmap over the buckets, so the next rank is found with
two find-first-set steps.  Merging a pre-token of n bytes takes O(n log n),
which keeps very long pre-tokens (encoded data, unbroken scripts) cheap.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Contractions, words, numbers, other signs and white space, as the published rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_ENTRIES = 250_000  # pre-tokens in each of the two generations that one Python worker remembers
MEMO_LENGTH = 40  # longer pre-tokens are merged anew each time


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to merge rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def latin_splitter(pattern: str) -> re.Pattern:
    """The split pattern for texts whose characters all lie below U+0100.

    Character classes are spelled out over those 256 characters, which lets
    the standard library's faster matcher stand in for Unicode properties.
    """

    def members(name: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(256) if regex.match(name, chr(c)))

    def spelled(found: regex.Match) -> str:
        if found[0] == r"\S":
            return f"[^{members(chr(92) + 's')}]"
        if found[0][0] == "[":
            return regex.sub(r"\\p\{\w+\}|\\s", lambda m: members(m[0]), found[0])
        return f"[{members(found[0])}]"

    return re.compile(regex.sub(r"\[[^\]]+\]|\\p\{\w+\}|\\[sS]", spelled, pattern))


class BytePairCodec(dict):
    """Encode texts to token ids and back; remembers the ids of short pre-tokens, packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.earlier: dict[str, bytes] = {}
        self.split = regex.compile(pattern).findall
        self.split_latin = latin_splitter(pattern).findall
        self.longest = max(map(len, ranks))
        self.size = max(ranks.values()) + 1
        self.bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        self.flags = [1 << i for i in range(1 << self.bits)]
        self.words = [0] * (1 << self.bits)  # all clear between two merges
        self.token_bytes = [b""] * self.size
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.token_lengths = np.array([len(t) for t in self.token_bytes], dtype=np.int64)

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.ranks.get(data)
            ids = np.array([whole] if whole is not None else self.merge(data), np.int32).tobytes()
        if len(piece) <= MEMO_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one pre-token by successive merges.

        ``following[i]`` is where the token starting at i ends and ``due[i]``
        the rank of the pair that starts there.  ``buckets`` holds, per rank,
        one position or a heap of several.  ``words[rank >> bits]`` marks the
        ranks with a bucket, and ``top`` the words with a mark, so two
        find-first-set steps give the lowest rank.  Entries whose rank is no
        longer due are stale and skipped.  The queue's steps stand in line
        because they run for every byte.
        """
        size, rank_of, longest = len(data), self.ranks.get, self.longest
        bits, low, flags, words = self.bits, (1 << self.bits) - 1, self.flags, self.words
        following = list(range(1, size + 1))
        preceding = list(range(-1, size - 1))
        due = [rank_of(data[i : i + 2], -1) for i in range(size - 1)]
        due.append(-1)
        buckets: dict[int, int | list[int]] = {}
        new = [(rank, i) for i, rank in enumerate(due) if rank >= 0]
        top = 0
        while True:
            for rank, i in new:
                if rank not in buckets:
                    buckets[rank] = i
                    word = rank >> bits
                    words[word] |= flags[rank & low]
                    top |= flags[word]
                elif isinstance(bucket := buckets[rank], int):
                    buckets[rank] = [bucket, i] if bucket < i else [i, bucket]
                else:
                    heappush(bucket, i)
            if not top:
                break
            word = (top & -top).bit_length() - 1
            marks = words[word]
            rank = (word << bits) + (marks & -marks).bit_length() - 1
            i = buckets[rank]
            if not isinstance(i, int):
                bucket, i = i, heappop(i)
            else:
                bucket = None
            if not bucket:
                del buckets[rank]
                words[word] = marks = marks & (marks - 1)
                if not marks:
                    top &= top - 1
            new = []
            if due[i] != rank:
                continue
            joined = following[i]
            following[i] = end = following[joined]
            due[joined] = due[i] = -1
            if end < size:
                preceding[end] = i
                stop = following[end]
                if stop - i <= longest and (rank := rank_of(data[i:stop], -1)) >= 0:
                    due[i] = rank
                    new.append((rank, i))
            before = preceding[i]
            if before >= 0:
                due[before] = rank = rank_of(data[before:end], -1) if end - before <= longest else -1
                if rank >= 0:
                    new.append((rank, before))
        ids, i = [], 0
        while i < size:
            end = following[i]
            ids.append(self.ranks[data[i:end]])
            i = end
        return ids

    def encode(self, text: str) -> np.ndarray:
        """All token ids of ``text``."""
        try:
            text.encode("latin-1")
            pieces = self.split_latin(text)
        except UnicodeEncodeError:
            pieces = self.split(text)
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def worker_codec(data: bytes, pattern: str) -> BytePairCodec:
    """One codec per Python worker and rank file, kept across batches and tasks."""
    return BytePairCodec(parse_ranks(data), pattern)


def read_ranks(df: DataFrame, path: str) -> bytes:
    """The rank file's bytes, read by Spark so that any store it knows will do."""
    return bytes(df.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", output: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``output``, the token ids of each whole ``text``; a null text counts as empty.

    All other columns pass unchanged; a column already named ``output`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(df, ranks_path))

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(shared.value, pattern)
        for texts in batches:
            ids = [codec.encode(t.as_py() or "") for t in texts]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            values = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return df.withColumn(output, encode(F.col(text)))


def decode_tokens(df: DataFrame, ranks_path: str, token_ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add ``output``, the bytes that each row's ``token_ids`` stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(df, ranks_path))

    @F.arrow_udf(T.BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(shared.value, SPLIT_PATTERN)
        for rows in batches:
            yield pa.array([codec.decode(r.values.to_pylist() if r.is_valid else []) for r in rows], pa.binary())

    return df.withColumn(output, decode(F.col(token_ids)))


def round_trip_texts(df: DataFrame, ranks_path: str, text: str = "text", token_ids: str = "token_ids",
                     decoded: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` and the ``decoded`` bytes they stand for, in one pass over the texts.

    The same as ``encode_texts`` followed by ``decode_tokens``, with one Python worker instead of two.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(df, ranks_path))

    @F.arrow_udf("struct<ids: array<int>, bytes: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(shared.value, pattern)
        for texts in batches:
            ids = [codec.encode(t.as_py() or "") for t in texts]
            back = pa.array([codec.decode(x.tolist()) for x in ids], pa.binary())
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))
            yield pa.StructArray.from_arrays([lists, back], ["ids", "bytes"])

    coded = df.withColumn("_coded", both(F.col(text)))
    return coded.withColumns({token_ids: F.col("_coded.ids"), decoded: F.col("_coded.bytes")}).drop("_coded")


def token_digests(token_ids: Column) -> Column:
    """Lower-case hex SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256)

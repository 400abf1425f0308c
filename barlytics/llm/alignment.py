"""Align the tokens of two tokenizers on the same text.

Where a token of each ends at the same byte lies a shared cut.  A shared cut near
the middle splits a text in two, and each half is split alike until no cut is
left; what remains between two cuts is a group of tokens that stand for the same
bytes.  Both tokenizers cut between words, so that recurring words are aligned once.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from barlytics.llm.bpe import SPLIT_PATTERN, parse_ranks, read_ranks
from barlytics.llm.memo import Memo
from barlytics.llm.tables import stored

ROWS = 256  # texts whose alignments a Python worker hands over at once
MEMO_ENTRIES = 250_000  # an alignment takes more memory than token ids
MAX_BROADCAST_PAIRS = 4_000_000  # rows of three numbers each
_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_BEFORE_SPACE = re.compile(r"(?s)(?<=\S)(?= .)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentence piece: U+2581 stands for a space, and ``<0xHH>`` for one byte."""
    if byte := _BYTE_PIECE.fullmatch(piece):
        return bytes([int(byte[1], 16)])
    return piece.replace("▁", " ").encode()


def word_spans(text: str) -> list[str]:
    """``text`` after a space, cut before every space at which no tokenizer joins its two sides."""
    spaced = " " + text
    if _LOOSE_SPACE.search(spaced):
        return _BEFORE_SPACE.split(spaced)
    return [" " + word for word in text.split(" ")]


def shared_ends(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """Positions of tokens that end together, in order; the last ones of both lists must.

    In a range whose last tokens end together, the ends are tried from the middle
    outward.  The first that the other list also has splits the range.
    """
    found = []
    ranges = [(0, len(a_ends) - 1, 0, len(b_ends) - 1)]
    while ranges:
        a_low, a_last, b_low, b_last = ranges.pop()
        middle = (a_low + a_last) // 2
        for step in range(a_last - a_low):
            i = middle + (-(step + 1) // 2 if step % 2 else step // 2)
            j = bisect_left(b_ends, a_ends[i], b_low, b_last)
            if b_ends[j] == a_ends[i]:
                ranges += [(i + 1, a_last, j + 1, b_last), (a_low, i, b_low, j)]
                break
        else:
            found.append((a_last, b_last))
    return found


class Aligner:
    """Tokens, groups and links of texts under the merge ranks A and the sentence-piece model B."""

    def __init__(self, a_ranks: bytes, b_model: bytes):
        ranks = parse_ranks(a_ranks)
        self.a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.memo = Memo(self.align_span, MEMO_ENTRIES)

    def align_span(self, span: str) -> tuple[str, bytes, int, int] | None:
        """Groups, links and token counts of a text that starts with a space; None if the tokens' bytes differ from it."""
        a, b = self.a.encode_ordinary(span), self.b.encode(span[1:])
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b or not b"".join(a_parts) == b"".join(b_parts) == span.encode():
            return None
        groups, links, a_from, b_from = [], array("q"), 0, 0
        for i, j in shared_ends(list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))):
            groups.append(f"{','.join(map(str, a[a_from:i + 1]))}|{','.join(map(str, b[b_from:j + 1]))}")
            links.append(a[i] << 32 | b[j])
            a_from, b_from = i + 1, j + 1
        return ";".join(groups), links.tobytes(), len(a), len(b)

    def align(self, text: str) -> tuple[str, np.ndarray, int, int]:
        """Groups, links (A's id in the upper half) and token counts of a whole text; all empty if it has no tokens."""
        spans = [self.memo[span] for span in word_spans(text)] if text else [None]
        if None in spans:
            return "", np.empty(0, np.int64), 0, 0
        groups, links, n_a, n_b = zip(*spans, strict=True)
        return ";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(n_a), sum(n_b)


@lru_cache(maxsize=1)
def _worker_aligner(a_ranks: bytes, b_model: bytes) -> Aligner:
    return Aligner(a_ranks, b_model)


def _alignment_column(texts: pa.Array, aligner: Aligner) -> pa.Array:
    """One struct per text, as ``align_tokens`` describes it."""
    groups, links, n_a, n_b = zip(*(aligner.align(t.as_py() or "") for t in texts), strict=True)
    pairs, times = zip(*(np.unique(x, return_counts=True) for x in links), strict=True)
    edges = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
    pairs = np.concatenate(pairs)
    parts = [pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, np.concatenate(times))]
    return pa.StructArray.from_arrays(
        [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array([len(x) for x in links], pa.int64()), pa.array(groups),
         pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(parts, ["a", "b", "times"]))],
        ["n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """Add the alignment of two tokenizers on every whole ``text``, read with a space before it.

    ``a_path`` names a byte-level tokenizer's merge ranks, ``b_path`` a sentence-piece
    model that puts the space itself.  New columns, which replace others of their
    names: ``n_a`` and ``n_b`` tokens; ``n_groups``; ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, the pairs of ids whose tokens end
    together, with the number of ``times`` in the text.  A text that is null or
    empty, or that either tokenizer's tokens don't spell exactly, has no tokens.
    """
    context = docs.sparkSession.sparkContext
    a_ranks, b_model = (context.broadcast(read_ranks(docs, path)) for path in (a_path, b_path))

    @F.arrow_udf("n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a: int, b: int, times: int>>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _worker_aligner(a_ranks.value, b_model.value)
        for texts in batches:
            for first in range(0, len(texts), ROWS):
                yield _alignment_column(texts[first:first + ROWS], aligner)

    new = ["n_a", "n_b", "n_groups", "groups", "links"]
    aligned = docs.select(*[c for c in docs.columns if c not in new], align(F.col(text)).alias("links"))
    return aligned.select(*[c for c in aligned.columns if c != "links"], "links.*")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by three numbers that rate them against the whole table.

    A pair's count is the number of times that all texts hold it linked.
    ``n_links`` counts a text's links, ``n_best`` those whose pair has the highest
    count of its B id, ties included, and ``count_sum`` adds up the pairs' counts.
    """
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("id"), F.col("links"),
                                 F.struct(*[c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]).alias("row")), "aligned")
    links = rows.select("id", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy("b"))
    pairs = stored(counts.select("a", "b", "count", (F.col("count") == highest).cast("int").alias("best")), "pairs")
    side = F.broadcast(pairs) if pairs.count() <= MAX_BROADCAST_PAIRS else pairs
    rated = links.join(side, ["a", "b"]).groupBy("id").agg(
        F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.select("id", "row").join(rated, "id", "left").select("row.*", *numbers)

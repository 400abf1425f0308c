"""Token counts of the sections of a text, from one encoding of the whole text.

The whole text is encoded once, so tokens are those a model sees.  Each token
covers a span of characters; spans are joined with the sections' intervals,
and a token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks, worker_codec

RULES = ("first", "last", "most")


def line_starts(text: str) -> np.ndarray:
    """Character positions at which the lines of ``text`` start; a line keeps its break."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.flatnonzero(points == 10) + 1))
    return starts[starts < max(1, len(text))]


def attribute_tokens(text: str, starts: np.ndarray, codec: BytePairCodec, rule: str = "most") -> np.ndarray:
    """How many tokens fall to each section; section i reaches from ``starts[i]`` to the next start.

    A token across a boundary goes to the section with its ``first`` character,
    its ``last``, or ``most`` of its characters (the earlier of equals).  A
    token that holds only part of a character counts where that character is.
    """
    lengths = codec.token_lengths[codec.encode(text)]
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    first, last = character[ends - lengths], character[ends - 1]
    low = np.searchsorted(starts, first, side="right") - 1
    high = np.searchsorted(starts, last, side="right") - 1
    owner = high if rule == "last" else low
    if rule == "most":
        owner = owner.copy()
        for token in np.flatnonzero(low != high):
            edges = np.concatenate(([first[token]], starts[low[token] + 1 : high[token] + 1], [last[token] + 1]))
            owner[token] = low[token] + np.argmax(np.diff(edges))
    return np.bincount(owner, minlength=len(starts))


def interval_tokens(text: str, begin: np.ndarray, end: np.ndarray, codec: BytePairCodec, rule: str = "most") -> np.ndarray:
    """How many tokens fall to each interval of characters; intervals may overlap, leave gaps and come in any order.

    Their bounds cut the text into pieces.  Each token goes to one piece, and
    an interval counts the tokens of its pieces.
    """
    if not text:
        return np.zeros(len(begin), int)
    bounds = np.unique(np.concatenate(([0], begin, end)).astype(int))
    bounds = bounds[bounds < len(text)]
    before = np.concatenate(([0], np.cumsum(attribute_tokens(text, bounds, codec, rule))))
    return before[np.searchsorted(bounds, end)] - before[np.searchsorted(bounds, begin)]


def count_section_tokens(docs: DataFrame, ranks_path: str, text: str = "text", rule: str = "most", sections: str | None = None) -> DataFrame:
    """One row per section of each text: ``doc_id``, ``section``, ``char_start``, ``char_end`` and ``n_tokens``.

    ``sections`` names a column with an array of structs ``char_start`` and
    ``char_end`` (exclusive; null for the text's own bounds); a text without
    any has no rows.  By default each line is a section.  The counts of a
    text's lines add up to its number of tokens, and null and empty texts have
    one empty line.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs, ranks_path))

    @F.arrow_udf("array<struct<char_start: int, char_end: int, n_tokens: int>>")
    def lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(shared.value, SPLIT_PATTERN)
        for texts in batches:
            starts, ends, counts, sizes = [], [], [], [0]
            for value in texts:
                whole = value.as_py() or ""
                begin = line_starts(whole)
                starts.append(begin)
                ends.append(np.append(begin[1:], len(whole)))
                counts.append(attribute_tokens(whole, begin, codec, rule) if whole else np.zeros(1, int))
                sizes.append(len(begin))
            parts = [pa.array(np.concatenate(c or [np.empty(0)]).astype(np.int32)) for c in (starts, ends, counts)]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)),
                                           pa.StructArray.from_arrays(parts, ["char_start", "char_end", "n_tokens"]))

    @F.arrow_udf("array<struct<char_start: int, char_end: int, n_tokens: int>>")
    def given(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        codec = worker_codec(shared.value, SPLIT_PATTERN)
        rows = []
        for value, parts in zip(texts.to_pylist(), intervals.to_pylist(), strict=True):
            whole, parts = value or "", [part or {"char_start": 0, "char_end": 0} for part in parts or ()]
            begin = np.clip(np.array([part["char_start"] or 0 for part in parts], int), 0, len(whole))
            end = np.array([len(whole) if part["char_end"] is None else part["char_end"] for part in parts], int)
            end = np.maximum(begin, np.minimum(end, len(whole)))
            counts = interval_tokens(whole, begin, end, codec, rule)
            rows.append([{"char_start": a, "char_end": b, "n_tokens": n} for a, b, n in zip(begin.tolist(), end.tolist(), counts.tolist(), strict=True)])
        return pa.array(rows, pa.list_(pa.struct([("char_start", pa.int32()), ("char_end", pa.int32()), ("n_tokens", pa.int32())])))

    found = lines(F.col(text)) if sections is None else given(F.col(text), F.col(sections).cast("array<struct<char_start: bigint, char_end: bigint>>"))
    counted = docs.select("doc_id", F.posexplode(found).alias("section", "part"))
    return counted.select("doc_id", "section", "part.*")

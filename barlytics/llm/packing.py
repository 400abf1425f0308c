"""Pack tokenised documents into training sequences of one length, by hierarchical best fit.

Documents are dealt into blocks.  In each block the longest piece goes first,
into the sequence that it fills best.  Nearly full sequences are finished.  The
others meet those of other blocks in the next round, each as one item that is
packed again, until one block holds them all or hardly any of them fit together.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlytics.llm.bpe import read_ranks
from barlytics.llm.memo import Memo
from barlytics.llm.tables import stored

BLOCK = 250_000  # items packed by one task, about
# Contractions, words, digits and other signs, as tokenizers with word ends split lower-case ASCII text.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+"
NEARLY_FULL = 0.995
STALLED = 0.9  # a round that leaves more of its items than this share is the last one
ROWS = 512  # texts whose tokens a Python worker hands over at once


@lru_cache(maxsize=2)
def _token_memo(definition: bytes, ascii_words: str | None) -> Memo:
    """Token ids of texts as little-endian 32-bit integers, kept across batches and tasks."""
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True  # in a text, their strings are ordinary text
    split = re.compile(ascii_words or "").findall
    merge = tokenizer.model.tokenize

    def encode(text: str) -> bytes:
        if ascii_words and text.isascii() and text.isprintable():
            ids = [token.id for word in split(text.lower()) for token in merge(word)]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    return Memo(encode)


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int | None = None,
                    text: str = "text", ascii_words: str | None = None) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, with the columns of ``docs`` but ``text``.

    A document is its whole text's tokens, then ``end_id`` if given.  Only longer
    ones are cut.  ``piece`` counts from 0, ``start`` is the number of the
    document's tokens before the piece, ``length`` its own, and ``tokens`` holds
    the ids as little-endian 32-bit integers.  Columns of these names are
    replaced.  A null text counts as empty; a document without any token has no
    row.

    A tokenizer that ignores case and white space can take words one by one and
    remember them.  ``ascii_words`` says so: it is the pattern by which such a
    tokenizer splits lower-case ASCII words, which then skip its Unicode steps.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs, tokenizer_path))
    tail = b"" if end_id is None else int(end_id).to_bytes(4, "little")
    size = 4 * capacity

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = _token_memo(shared.value, ascii_words)

        def cut(text: str) -> list[bytes]:
            words = text.replace("\n", " ").split(" ") if ascii_words else [text]
            tokens = b"".join(map(memo.__getitem__, words)) + tail
            return [tokens[at:at + size] for at in range(0, len(tokens), size)]

        for texts in batches:
            for first in range(0, len(texts), ROWS):
                yield pa.array([cut(t.as_py() or "") for t in texts[first:first + ROWS]], pa.list_(pa.binary()))

    others = [c for c in docs.columns if c not in (text, "piece", "start", "length", "tokens")]
    cut = docs.select(*others, F.posexplode(pieces(F.col(text))).alias("piece", "tokens"))
    return cut.select(*others, "piece", (F.col("piece").cast("bigint") * capacity).alias("start"),
                      (F.octet_length("tokens") / 4).cast("bigint").alias("length"), "tokens")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: longest first, each into the bin with the least room that suffices.

    Bins are kept by the room left in them, and the bits of one integer mark
    which rooms exist.  An item above ``capacity`` has a bin of its own.
    """
    bins = np.empty(len(sizes), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms = opened = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = max(capacity, size), opened
            opened += 1
        bins[item] = own
        if left := room - size:
            by_room.setdefault(left, []).append(own)
            rooms |= 1 << left
    return bins


def _fill_sequences(capacity: int):
    """A function that packs one block of sequences into fewer, fuller ones."""

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        fill = table["fill"].to_numpy()
        bins = best_fit(fill, capacity)
        order = np.argsort(bins, kind="stable")
        firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        before = np.cumsum(fill[order]) - fill[order]
        place = before - np.repeat(before[firsts], np.diff(firsts, append=len(order)))
        items, offsets = (table[name].take(pa.array(order)).combine_chunks() for name in ("items", "offsets"))
        counts = items.value_lengths().to_numpy()
        edges = pa.array(np.append((np.cumsum(counts) - counts)[firsts], counts.sum()).astype(np.int32))
        moved = offsets.flatten().to_numpy() + np.repeat(place, counts)
        return pa.table({
            "items": pa.ListArray.from_arrays(edges, items.flatten()),
            "offsets": pa.ListArray.from_arrays(edges, pa.array(moved, pa.int64())),
            "fill": np.add.reduceat(fill[order], firsts),
        })

    return pack_block


def pack(items: DataFrame, capacity: int = 4096, length: str = "length", block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each row lies in sequences of at most ``capacity``.

    Rows follow each other in a sequence without gaps, from offset 0.  A null
    ``length`` counts as 0, and a row longer than ``capacity`` has a sequence of
    its own.  All other columns stay; columns of the two new names are replaced.
    """
    kept = items.drop("sequence_id", "offset")
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("bigint")
    rows = stored(kept.select(F.monotonically_increasing_id().alias("item"), size.alias("fill"), F.struct("*").alias("row")), "items")
    waiting = rows.select(F.array("item").alias("items"), F.array(F.lit(0).cast("bigint")).alias("offsets"), "fill")
    finished, count, level = [], rows.count(), 0
    while True:
        blocks = max(1, -(-count // block))
        dealt = waiting.withColumn("block", F.pmod(F.xxhash64(F.get("items", F.lit(0)), F.lit(level)), F.lit(blocks)))
        packed = stored(dealt.groupBy("block").applyInArrow(
            _fill_sequences(capacity), "items array<bigint>, offsets array<bigint>, fill bigint"), "sequences")
        full = F.col("fill") >= NEARLY_FULL * capacity
        left = packed.filter(~full).count() if blocks > 1 else 0
        if not left or left > STALLED * count:
            finished.append(packed)
            break
        finished.append(packed.filter(full))
        waiting, count, level = packed.filter(~full), left, level + 1
    places = reduce(DataFrame.unionByName, finished).select(
        F.get("items", F.lit(0)).alias("sequence_id"), F.inline(F.arrays_zip("items", "offsets")))
    placed = places.select(F.col("items").alias("item"), "sequence_id", F.col("offsets").alias("offset"))
    return rows.join(placed, "item").select("row.*", "sequence_id", "offset")


def sequence_tokens(packed: DataFrame) -> DataFrame:
    """The whole ``tokens`` of every ``sequence_id``, from packed pieces that still hold theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("tokens").alias("tokens"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["tokens"], "")).alias("tokens"))

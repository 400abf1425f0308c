"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is cut into segments and mapped to the vector of bit counts per
segment.  The Manhattan distance of two such vectors never exceeds the Hamming
distance of the fingerprints, so candidates come from a range join on the grid
of count vectors, and the fingerprints themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.components import connected_components
from barlytics.llm.tables import stored

SEGMENTS = 16
HASH_SEED = 42
_CHUNK = 1 << 16  # shingles hashed before their bits are added up
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority bits of the hashes of all word shingles, as a signed 64-bit integer.

    A to Z count as lower case.  A text with fewer words than a shingle is one
    shingle; a text without words gives zero.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        count = min(_CHUNK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, count), repeat(HASH_SEED)), np.uint64, count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, output: str = "fingerprint") -> DataFrame:
    """Add ``output``, the whole text's SimHash as a bigint; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py() or "", shingle) for t in texts], pa.int64())

    return docs.withColumn(output, hashed(F.col(text)))


def grid_cell(value: Column) -> Column:
    """Bits set in each of the 16 four-bit segments, plus one, packed into four bits each."""

    def masked(x: Column, mask: int) -> Column:
        return x.bitwiseAND(F.lit(mask))

    odd, even = masked(value, 0x5555555555555555), masked(F.shiftrightunsigned(value, 1), 0x5555555555555555)
    pairs = F.shiftleft(odd.bitwiseAND(even), 1).bitwiseOR(odd.bitwiseXOR(even))  # their sums, without the sign bit's overflow
    low = masked(pairs, 0x3333333333333333)
    return low + masked(F.shiftrightunsigned(pairs, 2), 0x3333333333333333) + F.lit(0x1111111111111111)


def linked_fingerprints(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` (0 to 2) bits.

    Count vectors at Manhattan distance two or less lie within one step of a
    common grid cell.  So every fingerprint goes to its own cell and the cells
    one step away, and pairs that meet are compared bit by bit.  The step
    conditions let a pair meet in one or two cells only.  Both sides have 33 rows
    per fingerprint, which size estimates miss, so the join never broadcasts one.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    steps = F.array(*(F.lit(sign << (4 * k)) if sign > 0 else F.lit(-(1 << (4 * k)))
                      for k in range(SEGMENTS) for sign in (1, -1)), F.lit(0).cast("bigint"))
    cells = values.select("fingerprint", grid_cell(F.col("fingerprint")).alias("own"))
    near = cells.select("fingerprint", "own", F.explode(steps).alias("step"))
    near = near.select("fingerprint", "own", (F.col("own") + F.col("step")).alias("cell"))
    a, b = near.alias("a"), near.alias("b")
    left_home, right_home = F.col("a.own") == F.col("a.cell"), F.col("b.own") == F.col("b.cell")
    once = F.when(F.col("a.own") == F.col("b.own"), left_home).otherwise(right_home | ~left_home)
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    pairs = a.join(b.hint("merge"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & once & close)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  Equal fingerprints form one class that takes part once, so
    a text copied a million times costs one grid entry.  Rows without an id
    get their group's smallest id, or null in a group without any.
    """
    hashed = stored(add_fingerprints(docs.select("doc_id", text), text, shingle).select("doc_id", "fingerprint"), "fingerprints")
    classes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits))
    joined = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    members = stored(groups.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return hashed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the smallest ``doc_id`` stays.

    Rows without an id stay; of rows that share one, one stays.
    """
    groups = near_duplicates(docs, text, shingle, max_bits)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.filter("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi")
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64(text))
    single = chosen.withColumn("_n", F.row_number().over(order)).filter("_n = 1").drop("_n")
    return single.select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))

"""Hard negatives: rows of other labels that score nearly as high as an anchor's own positives.

Each positive asks for the best negatives in a window of scores below its own.
The windows of one anchor overlap, so the positives' scores cut the scores into
disjoint slots.  Every block of vectors gives the best rows of each slot, blocks
are merged slot by slot, and a window then reads its own slot and all lower ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.tables import stored
from barlytics.llm.vectors import is_finite, matrix

BLOCK = 16_384  # vectors in a block, about
ANCHOR_BLOCK = 4_096
AT_ONCE = 256  # anchors whose scores are held together


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, the earlier of equals first."""
    at = np.flatnonzero(allowed)
    found = scores[at]
    if len(at) > k:
        near = found >= np.partition(found, -k)[-k]
        at, found = at[near], found[near]
    return at[np.argsort(-found, kind="stable")][:k]


def _search(k: int, same_label: bool):
    """A function that gives each anchor's best rows in one block of vectors, per slot.

    ``limits`` are an anchor's slots: the highest score of each, in descending
    order.  Without limits there is one slot for all scores.
    """

    def found(anchors: pa.Table, block: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        block = block.sort_by("id")
        ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), matrix(block, "v", np.float64)
        own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        asked, limits = matrix(anchors, "v", np.float64), anchors["limits"].to_pylist()
        for first in range(0, len(asked), AT_ONCE):
            for row, scores in enumerate(asked[first:first + AT_ONCE] @ vectors.T, first):
                allowed = (labels == own_labels[row]) & (ids != own_ids[row]) if same_label else labels != own_labels[row]
                edges = limits[row] or [np.inf]
                for slot, (high, low) in enumerate(zip(edges, [*edges[1:], -np.inf], strict=True)):
                    at = _best(scores, allowed & (scores <= high) & (scores > low), k)
                    yield np.full(len(at), own_ids[row]), np.full(len(at), slot), ids[at], scores[at]

    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        rows = list(found(anchors, block)) if anchors.num_rows and block.num_rows else []
        columns = map(np.concatenate, zip(*rows, strict=True)) if rows else [np.empty(0)] * 4
        return pa.table([c.astype(np.int64) for c in columns], ["anchor_id", "slot", "found_id", "score"])

    return search


def _best_rows(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool, blocks: int, anchor_blocks: int) -> DataFrame:
    """Each anchor's ``k`` best rows per slot over all blocks, with their ``rank`` in the slot."""

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select(*[F.col(c).alias(c) for c in df.columns], F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["length", "block", "asked"]
    pairs = dealt(anchors, "asked", anchor_blocks, "block", blocks).groupBy(*keys).cogroup(
        dealt(vectors, "block", blocks, "asked", anchor_blocks).groupBy(*keys))
    rows = pairs.applyInArrow(_search(k, same_label), "anchor_id bigint, slot bigint, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: str, k: int = 5, positives: int = 5, percent: int = 80, vector: str = "vector",
                   ident: str = "vec_id", label: str = "label") -> DataFrame:
    """The ``k`` best rows of other labels within ``percent`` and 100 per cent of each positive's score.

    ``rows`` holds whole-number vectors, scored by their inner product, which is
    exact below 2**53.  Anchors are the rows that the SQL condition ``is_anchor``
    on ``id`` holds for; an anchor's positives are its best other rows of the same
    label.  Equal scores go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores; a
    positive without negatives has no row.

    Rows with a null id, a null label, or a null or non-finite vector take no
    part.  Of rows that share an id, the one with the smallest label, then vector,
    counts.  Only vectors of equal length meet.
    """
    usable = rows.filter(F.col(ident).isNotNull() & F.col(label).isNotNull() & is_finite(F.col(vector)))
    one = usable.groupBy(F.col(ident).cast("bigint").alias("id")).agg(
        F.min(F.struct(F.col(label).cast("bigint").alias("label"), F.col(vector).alias("v"))).alias("row"))
    vectors = stored(one.select("id", "row.label", "row.v", F.size("row.v").alias("length")), "vectors")
    anchors = vectors.filter(is_anchor)
    blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK), (anchors, ANCHOR_BLOCK)))
    no_limits = anchors.withColumn("limits", F.lit(None).cast("array<bigint>"))
    own = stored(_best_rows(no_limits, vectors, positives, True, blocks, anchor_blocks), "positives")
    limits = own.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
    slots = _best_rows(anchors.join(limits, "id"), vectors, k, False, blocks, anchor_blocks)
    # At most k rows for each of an anchor's few slots, best first.
    ladder = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score")))).alias("ladder"))
    below = F.slice(F.filter("ladder", lambda x: x["negative_score"] <= F.col("positive_score")), 1, k)
    near = F.filter(below, lambda x: percent * F.col("positive_score") <= 100 * x["negative_score"])
    asked = own.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).join(ladder, "anchor_id")
    found = asked.select("anchor_id", "positive_id", "positive_score", F.posexplode(near).alias("place", "row"))
    return found.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "row.negative_id", "positive_score", "row.negative_score")

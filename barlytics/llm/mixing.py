"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  The document rates closest to one
copy each (in relative entropy, between none and two copies) that meet the
target are exponentially tilted by document size; one multiplier per source,
found by Newton steps on the convex dual, fixes them.  Rates depend on a
document's source and size alone, so the steps run on counts per source and
size, and each source is solved where its counts lie.  The rates are then
rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.tables import stored
from barlytics.operators.numbering import number_rows

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5  # words of the mix per word of input
MOST_COPIES = 2
NEWTON_STEPS = 40
CORRECTIONS = 4
SLICES = 64  # parts of a group of equal source and size that are ranked apart
NO_ID = 2**63 - 1


def word_count(text: Column) -> Column:
    """Runs of characters other than white space (U+0009 to U+000D and the space)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per source its size and target; ``sizes`` holds ``source``, ``size`` and ``n`` (documents of that size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  A target stops at twice its source's size; the
    rest is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], start=0, name="rank")
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int"))
    sources = stored(ranked.select("source", "source_size", weight.alias("weight")), "sources")
    limit = MOST_COPIES * F.col("source_size")
    whole, level, before = share * float(sources.agg(F.sum("source_size")).first()[0] or 0), 0.0, None
    while level != before:
        full = limit <= level * F.col("weight")
        spent, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (whole - (spent or 0)) / open_weight if open_weight else level
    return sources.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def tilt(sizes: Column, total: Column, count: Column, target: Column) -> Column:
    """Newton's multiplier for one source from its array of (size, n), per mean document size."""
    mean = total / count

    def step(multiplier: Column) -> Column:
        def add(sums: Column, entry: Column) -> Column:
            x = entry["size"] / mean
            rate = MOST_COPIES / (1 + F.exp(-multiplier * x))
            return F.struct((sums["words"] + entry["n"] * x * rate).alias("words"),
                            (sums["slope"] + entry["n"] * x * x * rate * (1 - rate / MOST_COPIES)).alias("slope"))

        sums = F.aggregate(sizes, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add,
                           lambda s: (target / mean - s["words"]) / F.greatest(s["slope"], F.lit(1e-9)))
        return multiplier + sums

    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda m, _: step(m))


def planned_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies to take of each (source, size) group, near the tilted rates and the source's target.

    Fractions of copies carry over from one size to the next smaller one.
    What then separates a source from its target is closed by single changes,
    each to the group of documents whose size fits the gap best.
    """
    counts = sizes.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("size", "n"))).alias("sizes"), F.sum("n").alias("count"))
    solved = counts.join(targets, "key").select("key", "source_size", "target", F.when(
        (F.col("target") < MOST_COPIES * F.col("source_size")) & (F.col("source_size") > 0),
        tilt(F.col("sizes"), F.col("source_size"), F.col("count"), F.col("target"))).alias("tilt"),
        (F.col("source_size") / F.col("count")).alias("mean"))
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), float(MOST_COPIES)).otherwise(
        MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))))
    source = Window.partitionBy("key")
    running = source.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)
    plan = sizes.join(solved, "key").withColumn("expected", F.col("n") * rate)
    plan = plan.withColumn("until", F.round(F.sum("expected").over(running), 0))
    plan = plan.withColumn("copies", (F.col("until") - F.coalesce(
        F.lag("until").over(source.orderBy(F.col("size").desc())), F.lit(0.0))).cast("bigint"))
    for _ in range(CORRECTIONS):
        plan = plan.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        change = F.greatest(-F.col("copies"), F.least(
            MOST_COPIES * F.col("n") - F.col("copies"), F.round(F.col("gap") / F.col("size"), 0).cast("bigint")))
        plan = plan.withColumn("change", F.when(F.col("size") > 0, change).otherwise(0))
        best = F.min(F.struct(F.abs(F.col("gap") - F.col("change") * F.col("size")), "size")).over(source)
        plan = plan.withColumn("best", best["size"]).withColumn(
            "copies", F.col("copies") + F.when(F.col("size") == F.col("best"), F.col("change")).otherwise(0))
    return plan.select("key", "size", "n", "copies", "source_size", "target")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``taken`` is ``copies`` (0, 1 or 2) times ``size``, and its sum per source
    comes near ``target``.  Null sources form a source of their own and null
    texts have size 0.  Which documents of equal source and size get a copy
    more is decided by a hash of their ids, so reruns agree.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    ident = F.xxhash64("doc_id")
    rows = stored(docs.select("doc_id", F.col(source).alias("source"), key.alias("key"), word_count(F.col(text)).alias("size"),
                              F.pmod(ident, F.lit(SLICES)).alias("slice")), "sizes")
    slices = stored(rows.groupBy("source", "key", "size", "slice").agg(F.count(F.lit(1)).alias("n")), "slices")
    sizes = slices.groupBy("source", "key", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(sizes, weights, share)
    targets = targets.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    plan = planned_copies(sizes.drop("source"), targets)
    earlier = Window.partitionBy("key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("key", "size", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    parts = offsets.join(plan, ["key", "size"])
    place = F.row_number().over(Window.partitionBy("key", "size", "slice").orderBy(F.xxhash64("doc_id"), "doc_id"))
    placed = rows.withColumn("place", place).join(parts, ["key", "size", "slice"])
    extra = (F.col("place") + F.col("offset") <= F.col("copies") % F.col("n")).cast("bigint")
    copies = F.floor(F.col("copies") / F.col("n")) + extra
    return placed.select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"),
                         (copies * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as mixed: every row as many times as ``mix_sources`` takes it.  Rows with one id are taken alike."""
    known = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    copies = mix_sources(docs, text, source).groupBy(known.alias("_doc")).agg(F.max("copies").alias("_copies"))
    joined = docs.withColumn("_doc", known).join(copies.filter("_copies > 0"), "_doc")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)

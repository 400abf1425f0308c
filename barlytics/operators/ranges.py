"""Lookups of date ranges in per-ticker histories, without pairing ranges with rows.

Ranges ask for few distinct days per ticker, however many ranges there are.  Those
days are sorted in between the ticker's own rows once.  Running totals there say
how many rows lie before each day, and two of them count the rows of a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_before(days: DataFrame, rows: DataFrame, weight: Column | None = None, payload: Column | None = None) -> DataFrame:
    """For each ``ticker`` and ``day``: what the ticker's ``rows`` dated before the day add up to.

    ``before`` counts those rows (or adds up their whole-number ``weight``),
    ``last_date`` is the latest date among them, and ``last_row`` the ``payload``
    of that date's row.  Both are NULL if there are none.  ``rows`` are first
    reduced to one per ticker and date, so a ticker's sorted series is never
    longer than the calendar, twice.
    """
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    kept = F.lit(None).cast("int") if payload is None else F.max(payload)
    dated = rows.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).groupBy("ticker", "date").agg(
        amount.alias("n"), kept.alias("row"))
    asked = days.select("ticker", "day").where(F.col("ticker").isNotNull() & F.col("day").isNotNull()).distinct()
    events = dated.select("ticker", F.col("date").alias("day"), F.lit(1).alias("is_row"), F.col("date").alias("last_date"), "n", "row")
    both = events.unionByName(asked.withColumn("is_row", F.lit(0)), allowMissingColumns=True)
    # Of a day's two entries the question comes first, so that it does not see the day's own row.
    so_far = Window.partitionBy("ticker").orderBy("day", "is_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.col("is_row") == 1, F.struct("last_date", "row")), ignorenulls=True).over(so_far)
    found = both.select("ticker", "day", "is_row", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("before"), latest.alias("latest"))
    answers = found.where(F.col("is_row") == 0).select("ticker", "day", "before", "latest.last_date", F.col("latest.row").alias("last_row"))
    return answers.drop("last_row") if payload is None else answers


def count_in_ranges(ranges: DataFrame, rows: DataFrame, start: str = "start_date", end: str = "end_date",
                    weight: Column | None = None) -> DataFrame:
    """Add ``row_count`` and ``last_date`` of the ticker's rows dated in ``[start, end)`` to every range.

    An empty range, or one without a ticker or an edge, counts 0 rows.
    """
    edges = ranges.select("ticker", F.explode(F.array(start, end)).alias("day"))
    index = rows_before(edges, rows, weight)
    first = index.select(F.col("ticker").alias("_t1"), F.col("day").alias("_from_day"), F.col("before").alias("_n1"))
    last = index.select(F.col("ticker").alias("_t2"), F.col("day").alias("_to_day"), F.col("before").alias("_n2"), "last_date")
    joined = ranges.join(first, (F.col("ticker") == F.col("_t1")) & (F.col(start) == F.col("_from_day")), "left").join(
        last, (F.col("ticker") == F.col("_t2")) & (F.col(end) == F.col("_to_day")), "left")
    count = F.greatest(F.coalesce(F.col("_n2") - F.col("_n1"), F.lit(0)), F.lit(0)).cast("bigint")
    counted = joined.withColumn("row_count", count)
    return counted.withColumn("last_date", F.when(F.col("row_count") > 0, F.col("last_date"))).drop(
        "_t1", "_from_day", "_n1", "_t2", "_to_day", "_n2")


def merge_ranges(ranges: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """The fewest ranges ``[start, end)`` per ticker that cover the same days; empty ones count for nothing.

    Only the latest end matters of ranges that start alike, which leaves at most
    one per calendar day to sort.
    """
    longest = ranges.where(F.col("ticker").isNotNull() & (F.col(end) > F.col(start))).groupBy("ticker", start).agg(F.max(end).alias(end))
    series = Window.partitionBy("ticker").orderBy(start)
    reached = F.max(end).over(series.rowsBetween(Window.unboundedPreceding, -1))
    opens = longest.withColumn("_opens", F.coalesce(F.col(start) > reached, F.lit(True)).cast("int"))
    numbered = opens.withColumn("_part", F.sum("_opens").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("ticker", "_part").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_part")

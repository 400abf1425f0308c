"""Price indicators: moving averages, directional movement, Wilder smoothing, ADX.

Windows count rows, not calendar days.  Moving averages come from one exact
running sum per series (see ``barlytics.functions.exact``): a window sum is
the running sum minus the running sum ``length`` rows earlier, so a window of
any length costs one ``lag`` per row instead of re-adding the whole frame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.functions.exact import exact_units, units_to_double
from barlytics.operators.series import (
    ROW_NUMBER,
    before_window,
    row_number_col,
    running_window,
    series_window,
    with_row_number,
)

ADX_LENGTH = 14
PREFIX = "_prefix"


def with_exact_prefix(df: DataFrame, column: str = "close", keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """Add ``_rn`` and the exact running sum of ``column`` (in 2**-66 units)."""
    if PREFIX in df.columns:
        return with_row_number(df, keys, order)
    prefix = F.sum(exact_units(F.col(column))).over(running_window(keys, order)).alias(PREFIX)
    if ROW_NUMBER in df.columns:
        return df.select("*", prefix)
    return df.select("*", F.row_number().over(series_window(keys, order)).alias(ROW_NUMBER), prefix)


def window_sum(length: int, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> Column:
    """Exact sum over the last ``length`` rows (fewer at the start of a series)."""
    earlier = F.lag(F.col(PREFIX), length).over(series_window(keys, order))
    return F.col(PREFIX) - F.coalesce(earlier, F.lit(0).cast("decimal(38,0)"))


def window_count(length: int | Column) -> Column:
    """Rows in a trailing window of ``length`` rows at the current row."""
    length = F.lit(length) if isinstance(length, int) else length
    return F.least(row_number_col(), length)


def with_window_sums(df: DataFrame, lengths: Mapping[str, Column], keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """Add exact trailing sums over as many rows as a column says, constant within a series.

    ``lengths`` maps an output column to its length.  A window's sum is the
    running sum less the one ``length`` rows earlier, so every row hands its
    running sum on to the row ``length`` places later.  One sort brings them
    together, whatever lengths the series have.
    """
    handed = [F.struct(F.lit(i).alias("kind"), length.cast("int").alias("rows")) for i, length in enumerate([F.lit(0), *lengths.values()])]
    spread = df.select("*", F.explode(F.array(*handed)).alias("_handed")).withColumn("_place", row_number_col() + F.col("_handed.rows"))
    arrived = Window.partitionBy(*keys).orderBy("_place", F.desc("_handed.kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = [F.last(F.when(F.col("_handed.kind") == i, F.col(PREFIX)), ignorenulls=True).over(arrived) for i in range(1, len(lengths) + 1)]
    sums = [(F.col(PREFIX) - F.coalesce(e, F.lit(0).cast("decimal(38,0)"))).alias(name) for name, e in zip(lengths, earlier, strict=True)]
    return spread.select("*", *sums).where(F.col("_handed.kind") == 0).drop("_handed", "_place")


def mean_from_sum(total: Column, count: Column) -> Column:
    return units_to_double(total) / count.cast("double")


def moving_averages(
    df: DataFrame,
    windows: Mapping[str, int],
    column: str = "close",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
) -> DataFrame:
    """Trailing means of ``column`` over several row windows at once.

    ``windows`` maps an output column to a window length.  The first rows of a
    series average whatever rows exist.
    """
    df = with_exact_prefix(df, column, keys, order)
    for length in windows.values():
        if length < 1:
            raise ValueError(f"window length must be positive, got {length}")
    means = [mean_from_sum(window_sum(length, keys, order), window_count(length)).alias(name) for name, length in windows.items()]
    return df.select("*", *means)


def moving_average(
    df: DataFrame,
    window: int,
    column: str = "close",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
    output: str | None = None,
) -> DataFrame:
    """Trailing mean of ``column`` over ``window`` rows, partial at the start."""
    return moving_averages(df, {output or f"mavg_{window}": window}, column, keys, order)


def directional_movement(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """True range ``tr`` and directional movement ``plus_dm`` / ``minus_dm``.

    All three are NULL on a series' first row.  Up and down moves are compared
    after rounding to six decimals, so equal moves give 0 to both sides.
    """
    w = series_window(keys, order)
    df = df.select(
        "*", F.lag("high").over(w).alias("_ph"), F.lag("low").over(w).alias("_pl"), F.lag("close").over(w).alias("_pc")
    )
    prev_high, prev_low, prev_close = F.col("_ph"), F.col("_pl"), F.col("_pc")
    up = F.col("high") - prev_high
    down = prev_low - F.col("low")
    up_r = F.round(up, 6)
    down_r = F.round(down, 6)
    first = prev_close.isNull()
    true_range = F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - prev_close), F.abs(F.col("low") - prev_close)
    )
    return (
        df.withColumn("tr", F.when(~first, true_range))
        .withColumn("plus_dm", F.when(~first, F.when((up_r > down_r) & (up_r > 0), up).otherwise(F.lit(0.0))))
        .withColumn("minus_dm", F.when(~first, F.when((down_r > up_r) & (down_r > 0), down).otherwise(F.lit(0.0))))
        .drop("_ph", "_pl", "_pc")
    )


def wilder_block(length: int) -> int:
    """Rows per block so that carried terms fall below e**-100 across a block."""
    decay = (length - 1) / length
    return max(1, math.ceil(100.0 / -math.log(decay)))


def wilder_smooth_many(
    df: DataFrame,
    columns: Mapping[str, str],
    length: int = ADX_LENGTH,
    first_row: int = 2,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
    known: Mapping[str, str] | None = None,
) -> DataFrame:
    """Wilder's recursive smoothing of several columns, as window sums.

    ``columns`` maps an input column to its output column.  Inputs start on
    row ``first_row``; the output is NULL before row ``first_row + length - 1``,
    where it is the mean of the first ``length`` inputs, and afterwards
    ``s[t] = (s[t-1] * (length - 1) + x[t]) / length``.  To go on from an earlier
    result, ``known`` maps output columns to columns whose value on that row
    replaces the mean.

    A window cannot read its own output, so the recurrence is written in
    closed form: ``s[t] = sum_k b**(t-k) * u[k]`` with ``b = (length-1)/length``,
    ``u`` the seed mean on the seed row and ``x / length`` after it.  Each
    series is cut into blocks of ``B`` rows; within a block the sum is
    ``b**j * running_sum(u / b**j)`` for offset ``j``, and the previous block
    adds its last partial sum times ``b**(j+1)``.  Older blocks weigh below
    e**-100 and drop out, which keeps ``b**-j`` finite on series of any length.
    """
    df = with_row_number(df, keys, order)
    rn = row_number_col()
    seed_row = first_row + length - 1
    w = series_window(keys, order)
    if length == 1:
        for source, target in columns.items():
            df = df.withColumn(target, F.when(rn >= seed_row, F.col(source)))
        return df

    known = known or {}
    decay = (length - 1) / length
    block = wilder_block(length)
    offset = (rn - 1) % block
    df = df.withColumn("_blk", F.floor((rn - 1) / block)).withColumn("_off", offset)
    seed_frame = w.rowsBetween(-(length - 1), 0)
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.pow(F.lit(decay), F.col("_off"))
    weighted = [
        F.when(rn == seed_row, F.col(known[target]) if target in known else F.avg(F.col(source)).over(seed_frame))
        .when(rn > seed_row, F.col(source) / F.lit(float(length)))
        .alias(f"_u_{target}")
        for source, target in columns.items()
    ]
    df = df.select("*", *weighted)
    local = [
        (growth * F.sum(F.col(f"_u_{target}") / growth).over(in_block)).alias(f"_local_{target}")
        for target in columns.values()
    ]
    df = df.select("*", *local)
    carries = [
        F.last(F.when(F.col("_off") == block - 1, F.col(f"_local_{target}")), ignorenulls=True)
        .over(before_window(keys, order))
        .alias(f"_carry_{target}")
        for target in columns.values()
    ]
    df = df.select("*", *carries)
    for target in columns.values():
        smoothed = F.col(f"_local_{target}") + F.pow(F.lit(decay), F.col("_off") + 1) * F.coalesce(
            F.col(f"_carry_{target}"), F.lit(0.0)
        )
        df = df.withColumn(target, F.when(rn >= seed_row, smoothed)).drop(f"_carry_{target}")
    return df.drop("_blk", "_off", *[f"_u_{t}" for t in columns.values()], *[f"_local_{t}" for t in columns.values()])


def wilder_smooth(
    df: DataFrame,
    column: str,
    output: str | None = None,
    length: int = ADX_LENGTH,
    first_row: int = 2,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
) -> DataFrame:
    """Wilder's smoothing of one column (see ``wilder_smooth_many``)."""
    return wilder_smooth_many(df, {column: output or f"{column}_smooth"}, length, first_row, keys, order)


def adx(
    df: DataFrame,
    length: int = ADX_LENGTH,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
    output: str = "adx",
    known_row: int | None = None,
    keep_smoothed: bool = False,
) -> DataFrame:
    """Average Directional Index after Wilder (1978).

    Directional movement is smoothed from row ``length + 1``; ``dx`` is
    ``100 * |sp - sm| / (sp + sm)`` (0 when both are 0), and the index is the
    same smoothing of ``dx``, defined from row ``2 * length``.  Values lie in
    0-100.  Without movement both smoothed values shrink alike and ``dx``
    stays; it is carried on where they have shrunk to 0.

    ``keep_smoothed`` keeps the smoothed movements as ``plus_smoothed`` and
    ``minus_smoothed``.  A series goes on from them where ``known_row`` is the row
    that has both and the index, in columns named ``known_`` and their names.
    """
    df = directional_movement(df, keys, order)
    known = {"_sp": "known_plus_smoothed", "_sm": "known_minus_smoothed", output: "known_adx"} if known_row else {}
    first, first_dx = (known_row - length + 1, known_row - length + 1) if known_row else (2, length + 1)
    df = wilder_smooth_many(df, {"plus_dm": "_sp", "minus_dm": "_sm"}, length, first, keys, order, known)
    total = F.col("_sp") + F.col("_sm")
    moving = F.when(total > 0, F.lit(100.0) * F.abs(F.col("_sp") - F.col("_sm")) / total)
    dx = F.coalesce(F.last(moving, ignorenulls=True).over(running_window(keys, order)), F.lit(0.0))
    df = df.withColumn("_dx", dx).withColumn("_dx", F.when(F.col("_sp").isNotNull(), F.col("_dx")))
    df = wilder_smooth_many(df, {"_dx": output}, length, first_dx, keys, order, known)
    if keep_smoothed:
        df = df.withColumns({"plus_smoothed": F.col("_sp"), "minus_smoothed": F.col("_sm")})
    return df.drop(*known.values(), "tr", "plus_dm", "minus_dm", "_sp", "_sm", "_dx")

"""Does the window pair that looked best keep its lead on periods that did not choose it?

The bars of a series are cut into blocks, and every choice of half of the blocks
serves once as training and the rest as test (combinatorial cross-validation).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.series import row_number_col
from barlytics.plans.sweep import annual_sharpe, spread_for_sweep, sweep_ledgers

NEAR = 1e-6  # ratios closer than this count as equal


def sweep_overfitting(
    bars: DataFrame,
    headlines: DataFrame | None = None,
    replies: DataFrame | None = None,
    blocks: int = 8,
    grid: Sequence[tuple[int, int]] | None = None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Per series with a bar for every block: how often the pair chosen in training falls below the median pair in the test.

    The pair with the greatest Sharpe ratio in training is chosen, the one with the
    smallest windows among equals.  ``train_sharpe`` and ``test_sharpe`` are its mean
    ratios.  Every pair trades the whole series once; its returns shrink to a count,
    a sum and a sum of squares for each block, which every choice of blocks adds up again.
    """
    counted = spread_for_sweep(bars, grid, keys=keys).withColumn("_bars", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("_bars") >= blocks)
    block = F.floor(F.lit(blocks) * (row_number_col() - 1) / F.col("_bars")).cast("int")
    pair = [*keys, "short_window", "long_window"]
    by_block = sweep_ledgers(counted, headlines, replies, grid, keys=keys).groupBy(*pair, block.alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("returns").alias("total"), F.sum(F.col("returns") * F.col("returns")).alias("squares"))

    # A choice of training blocks is a number whose bits name them.
    choices = [sum(1 << b for b in chosen) for chosen in combinations(range(blocks), blocks // 2)]
    halves = by_block.withColumn("choice", F.explode(F.array(*map(F.lit, choices)))).withColumn("half", F.bit_get("choice", "block"))

    def ratio(half: int) -> Column:
        return annual_sharpe(*[F.sum(F.when(F.col("half") == half, F.col(c))) for c in ("n", "total", "squares")])

    ratios = halves.groupBy(*pair, "choice").agg(ratio(1).alias("train"), ratio(0).alias("test"))
    # A list holds one entry for each pair of the grid.
    contests = ratios.groupBy(*keys, "choice").agg(
        F.max("train").alias("best"), F.median("test").alias("middle"),
        F.collect_list(F.struct("short_window", "long_window", "train", "test")).alias("pairs"))
    winner = F.array_min(F.filter("pairs", lambda p: p["train"] >= F.col("best") - NEAR))
    won = contests.select(*keys, "middle", winner.alias("winner"))
    return won.groupBy(*keys).agg(
        (F.avg((F.col("winner.test") < F.col("middle") - NEAR).cast("int")) * 100).alias("overfit_pct"),
        F.avg("winner.train").alias("train_sharpe"), F.avg("winner.test").alias("test_sharpe"))

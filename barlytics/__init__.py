"""barlytics: daily-bar trading analytics as Spark DataFrame operators.

Every operator takes and returns a DataFrame holding many series at once
(one series per ticker, run or parameter set), so a whole universe of
tickers and backtest requests runs in one distributed job.
"""

__version__ = "0.1.0"

SERIES_KEYS = ("ticker",)

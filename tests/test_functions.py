import datetime as dt

from pyspark.sql import functions as F

from barlytics.functions.dates import parse_bar_date
from barlytics.functions.formatting import metric_label, two_decimals
from barlytics.functions.sentiment import normalize_sentiment

DATE_CASES = {
    "2022-01-03 23:00:00-05:00": dt.date(2022, 1, 3),
    "2022-01-03 00:00:00+09:00": dt.date(2022, 1, 3),
    "2022-01-03": dt.date(2022, 1, 3),
    "2022-01-03T00:00:00": dt.date(2022, 1, 3),
    "2020-02-29": dt.date(2020, 2, 29),
    "junk": None,
    "": None,
    "NaT": None,
    "n/a": None,
    "1e9": None,
    "Date": None,
    "null": None,
    "2019-02-30": None,
    "2019-02-29": None,
    "2018-13-01 00:00:00": None,
    "0000-01-01": None,
    "31/12/2019": None,
    " 2022-01-03": None,
    "2022-01-03 ": None,
    "2022-01-03 24:00:00": None,
    "2022-01-03 12:60:00": None,
}


def test_parse_bar_date(spark):
    df = spark.createDataFrame([(k,) for k in DATE_CASES], "s string")
    got = {r.s: r.d for r in df.select("s", parse_bar_date("s").alias("d")).collect()}
    assert got == DATE_CASES


# Raw classifier answers below are made up for the test.
REPLY_CASES = {
    " negative\n": "Negative",
    "NEGATIVE": "Negative",
    "NEGATIVE\r\n": "Negative",
    "POSITIVE": "Positive",
    "\tpositive": "Positive",
    "　Positive ": "Positive",
    "neutral": "Neutral",
    "Negative.": "Neutral",
    "Mixed": "Neutral",
    "": "Neutral",
    "Ｐｏｓｉｔｉｖｅ": "Neutral",
    "Positive\n\nThe headline points to stronger demand.": "Neutral",
    None: "Neutral",
}


def test_normalize_sentiment(spark):
    df = spark.createDataFrame([(k,) for k in REPLY_CASES], "r string")
    got = {r.r: r.l for r in df.select("r", normalize_sentiment("r").alias("l")).collect()}
    assert got == REPLY_CASES


def test_two_decimals_matches_python(spark):
    values = [1.015, 0.125, 2.675, -0.001, -1234.5678, 1e6, 3.0, 0.005, 1.005, 12345678.125, -0.0, 1e15 + 0.3,
              2.0**40 + 0.375, 0.0049999999999999, 123.455, -99999.995, 1e-300, 5e20, 1.7e22, -3.3e35]
    df = spark.createDataFrame([(v,) for v in values] + [(float("inf"),), (float("nan"),), (None,)], "v double")
    got = [r.t for r in df.select(two_decimals(F.col("v")).alias("t")).collect()]
    assert got == [f"{v:,.2f}" for v in values] + ["inf", "nan", "nan"]


def test_metric_label(spark):
    df = spark.createDataFrame([("max_drawdown_pct",), ("initial_capital",)], "m string")
    got = [r.l for r in df.select(metric_label(F.col("m")).alias("l")).collect()]
    assert got == ["Max Drawdown Pct".ljust(25), "Initial Capital".ljust(25)]


def test_bar_date_rejects_a_trailing_line_break(spark):
    from barlytics.functions.dates import parse_bar_date

    df = spark.createDataFrame([("2022-01-03\n",), ("2022-01-03",)], "t string")
    assert [r[0] is None for r in df.select(parse_bar_date("t")).collect()] == [True, False]

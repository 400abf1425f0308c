"""Batch scoring with a caller-supplied model, and its use in the veto."""

import hashlib

import pandas as pd

from barlytics.functions.headline_tone import headline_tone
from barlytics.operators.sentiment import classify_with_model
from barlytics.plans.strategy import generate_signals
from barlytics.session import new_work_dir
from barlytics.sources.answers import AnswerTable
from helpers import BAR_SCHEMA, series_frame

# Raw answers of a stand-in model, chosen by a hash of the text; made up for the test.
STUB_ANSWERS = [" negative\n", "POSITIVE", "Neutral", "Negative.", "Negative"]


def test_model_labels_distinct_texts(spark):
    answers = list(STUB_ANSWERS)

    def stub_model(texts: pd.Series) -> pd.Series:
        import hashlib

        return texts.map(lambda t: answers[hashlib.md5(t.encode()).digest()[0] % 5])

    def failing_model(texts: pd.Series) -> pd.Series:
        raise RuntimeError("model unavailable")

    df = spark.createDataFrame([(t,) for t in ["a", "b", "a", "c", None]], "headline string")
    got = {r.text: r.label for r in classify_with_model(df, stub_model).collect()}
    want = {t: {" negative\n": "Negative", "POSITIVE": "Positive", "Neutral": "Neutral", "Negative.": "Neutral",
                "Negative": "Negative"}[STUB_ANSWERS[hashlib.md5(t.encode()).digest()[0] % 5]] for t in "abc"}
    assert got == want
    assert {r.label for r in classify_with_model(df, failing_model).collect()} == {"Neutral"}

    def fussy_model(texts: pd.Series) -> pd.Series:
        if "b" in set(texts):
            raise ValueError("cannot answer this text")
        return texts.map(lambda t: "Positive")

    one_task = df.coalesce(1)
    assert {r.text: r.label for r in classify_with_model(one_task, fussy_model).collect()} == {
        "a": "Positive", "b": "Neutral", "c": "Positive"}
    assert {r.label for r in classify_with_model(df, None).collect()} == {"Neutral"}


def test_second_run_asks_only_about_new_texts(spark):
    answers = AnswerTable(spark, new_work_dir(spark, "answers"))
    asked = spark.sparkContext.accumulator(0)

    def model(texts: pd.Series) -> pd.Series:
        asked.add(len(texts))
        return texts.map(lambda t: None if t == "fails" else "Negative")

    def run(*texts):
        df = spark.createDataFrame([(t,) for t in texts], "headline string")
        return {r.text: r.label for r in classify_with_model(df, model, answers=answers).collect()}

    assert run("a", "b", "a", "fails", None) == {"a": "Negative", "b": "Negative", "fails": "Neutral"}
    assert asked.value == 3
    assert run("a", "c", "fails", "A") == {"a": "Negative", "c": "Negative", "fails": "Neutral", "A": "Negative"}
    assert asked.value == 6  # "c", "A" and once more the text whose call failed
    assert run("a", "b") == {"a": "Negative", "b": "Negative"} and asked.value == 6


def test_headline_tone():
    # Headlines made up for the test.
    texts = pd.Series(["Maker WINS record order", "Plant shutdown, maker warns", "Maker wins order, cuts jobs", "Slideshow", ""])
    assert headline_tone(texts).tolist() == ["Positive", "Negative", "Neutral", "Neutral", "Neutral"]


def test_model_veto_cancels_only_negative_buys(spark):
    closes = [10, 10, 10, 12, 14, 13, 9, 8, 11, 15, 16, 18, 17, 16]
    bars = spark.createDataFrame(series_frame(closes), BAR_SCHEMA)
    days = [r.date for r in bars.orderBy("date").collect()]
    # Headlines made up for the test: one on each buy day (rows 4 and 10) and one on a sell day.
    news = spark.createDataFrame(
        [(1, days[3], None, "bad news", None), (2, days[9], None, "good news", None), (3, days[6], None, "bad news", None)],
        "headline_id bigint, news_date date, ticker string, headline string, source string",
    )

    def model(texts):
        return texts.map(lambda t: " negative\n" if t == "bad news" else "POSITIVE")

    rows = generate_signals(bars, 2, 4, 0, headlines=news, classifier=model).orderBy("date").collect()
    assert [r.positions for r in rows] == [None, 0, 0, 0, 0, 0, -1, 0, 0, 1, 0, 0, 0, -1]
    plain = generate_signals(bars, 2, 4, 0, headlines=news).orderBy("date").collect()
    assert [r.positions for r in plain][3] == 1

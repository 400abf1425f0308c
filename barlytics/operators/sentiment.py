"""Sentiment labels for headlines: from landed classifier replies, or a caller's model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.sentiment import NEUTRAL, normalize_sentiment
from barlytics.session import checkpoint_root
from barlytics.sources.answers import ANSWERS, AnswerTable

_EPOCH_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', replied_at)"


def reply_rank() -> F.Column:
    """Sort key whose minimum is the reply to trust for a headline.

    Greatest attempt, then latest reply time, then the smallest reply text
    with a failed (NULL) reply last.
    """
    return F.struct(
        (-F.col("attempt")).alias("a"),
        (-F.expr(_EPOCH_MICROS)).alias("t"),
        F.col("reply").isNull().cast("int").alias("n"),
        F.col("reply").alias("reply"),
    )


def chosen_replies(replies: DataFrame) -> DataFrame:
    """One reply per headline id (``headline_id``, ``reply``), by ``reply_rank``.

    A grouped ``min`` aggregates partially before the shuffle, so logged
    copies and hot headlines combine map-side.
    """
    return replies.groupBy("headline_id").agg(F.min(reply_rank()).alias("_r")).select("headline_id", "_r.reply")


def classify_from_replies(headlines: DataFrame, replies: DataFrame, keep_reply: bool = False) -> DataFrame:
    """``headline_id`` and ``label`` for every headline; no usable reply means Neutral.

    Labels belong to the id, not the text.  Replies for unknown ids are
    ignored.
    """
    chosen = chosen_replies(replies)
    labelled = headlines.select("headline_id").join(chosen, "headline_id", "left")
    cols = [F.col("headline_id"), normalize_sentiment(F.col("reply")).alias("label")]
    if keep_reply:
        cols.append(F.col("reply"))
    return labelled.select(*cols)


Classifier = Callable[[pd.Series], pd.Series]


def classify_with_model(texts: DataFrame, classifier: Classifier | None = None, column: str = "headline",
                        answers: AnswerTable | None = None) -> DataFrame:
    """Label the distinct values of ``column`` with a caller-supplied model.

    ``classifier`` maps a pandas Series of texts to a Series of raw answers;
    it runs in Python workers on Arrow batches (``mapInPandas``), once per
    distinct text.  Where a batch raises, its texts are tried one by one; a
    text that still raises, or a NULL answer, gives Neutral.
    With no classifier every label is Neutral and no Python worker starts.
    With ``answers`` the model sees only texts that this table lacks, and its
    answers are added there.  Otherwise they are checkpointed.  Either way a
    retried task cannot change a label.
    """
    distinct = texts.select(F.col(column).alias("text")).where(F.col("text").isNotNull()).distinct()
    if classifier is None:
        return distinct.select("text", F.lit(NEUTRAL).alias("label"))

    def ask(texts: pd.Series) -> pd.Series:
        try:
            return pd.Series(classifier(texts), index=texts.index, dtype="object")
        except Exception:
            if len(texts) == 1:
                return pd.Series([None], index=texts.index, dtype="object")
            return pd.concat([ask(texts.iloc[i : i + 1]) for i in range(len(texts))])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"text": batch["text"], "answer": ask(batch["text"])})

    label = normalize_sentiment(F.col("answer")).alias("label")
    if answers is not None:
        answers.add(answers.unanswered(distinct).mapInPandas(score, ANSWERS))
        return distinct.join(answers.read(), "text", "left").select("text", label)
    labels = distinct.mapInPandas(score, ANSWERS).select("text", label)
    checkpoint_root(texts.sparkSession)
    return labels.checkpoint(eager=True)

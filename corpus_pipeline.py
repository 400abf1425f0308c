"""Turn the documents table into a tokenised training mix, stage by stage.

Every stage takes the session, the documents that the stage before kept and
the folder of tables, and returns the documents that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.bpe import round_trip_texts
from barlytics.llm.jobs import rank_file
from barlytics.llm.line_chunks import remove_repeated_passages
from barlytics.llm.mixing import repeat_documents
from barlytics.llm.simhash import keep_one_of_each
from barlytics.llm.tables import corpus_table, stored
from barlytics.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that score as toxic."""
    model = fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, output="_toxicity").filter(F.col("_toxicity") < THRESHOLD).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds; documents all stay."""
    cleaned = remove_repeated_passages(docs, removed="_removed").drop("_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return repeat_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``round_trip`` tells whether its ids decode to the same bytes."""
    decoded = round_trip_texts(docs, rank_file())
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``; each stage's result is stored before the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)

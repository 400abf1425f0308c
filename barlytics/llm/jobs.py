"""Corpus jobs: each applies one operator to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.alignment import align_tokens, rate_links
from barlytics.llm.bpe import round_trip_texts, token_digests
from barlytics.llm.cap_filters import embedding_near_duplicates
from barlytics.llm.line_chunks import remove_repeated_passages
from barlytics.llm.mixing import mix_sources
from barlytics.llm.packing import WORD_END_PATTERN, document_pieces, pack
from barlytics.llm.simhash import near_duplicates
from barlytics.llm.tables import corpus_table
from barlytics.llm.token_counts import count_section_tokens
from barlytics.llm.top_k import searchable, top_k
from barlytics.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out, score_toxicity
from barlytics.llm.warc import archive_round_trip
from barlytics.llm.wrappers import extract_articles

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], name))}"


def rank_file() -> str:
    """The default merge ranks."""
    return tokenizer_file(RANK_FILE)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best inner products of every fiftieth embedding over all others, in whole 256ths."""
    vectors = searchable(corpus_table(spark, data_dir, "embeddings"), "embedding")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that cosines of 0.98 or more link."""
    return embedding_near_duplicates(corpus_table(spark, data_dir, "embeddings"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per line of every document, counted in the encoding of the whole document."""
    return count_section_tokens(corpus_table(spark, data_dir, "documents"), rank_file())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_articles(corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record says it, after writing and reading the archives."""
    return archive_round_trip(corpus_table(spark, data_dir, "pages")).drop("payload", "url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document already holds."""
    cleaned = remove_repeated_passages(corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix that weighs the sources 5, 2, 1 in turn."""
    return mix_sources(corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, corpus_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes decoded from them."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = round_trip_texts(docs, rank_file())
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          token_digests(F.col("token_ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates."""
    groups = near_duplicates(corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of at most 4096 tokens and their places in as few full sequences as possible."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = document_pieces(docs, tokenizer_file("word_bpe_49k.json"), 4096, end_id=1, ascii_words=WORD_END_PATTERN)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(digests, 4096)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the aligned pairs are."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256")))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import divergence, layout, leaks, near_copies, pieces, placement, quality_votes, repeats, toxicity, url_filter
from strata.llm.shared import corpus_table
from strata.session import run_dir

SHARDS = [f"shard-{k:03d}" for k in range(64)]
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def fold(parts: int) -> Column:
    """A stable fold number from the document's id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def piece_model() -> pieces.PieceModel:
    return pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def scored(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the labels of fold 0 of 5 are held out."""
    documents, held_out = corpus_table(spark, folder, "documents"), fold(5) == 0
    model = quality_votes.fit(documents, corpus_table(spark, folder, "labels").where(~held_out), "quality")
    return scored(documents, quality_votes.score(F.col("text"), model, documents), held_out)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 2 of 4 are held out."""
    documents, held_out = corpus_table(spark, folder, "documents"), fold(4) == 2
    model = toxicity.fit(documents, corpus_table(spark, folder, "labels").where(~held_out), "toxic")
    return scored(documents, toxicity.score(F.col("text"), model, documents), held_out)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    return divergence.judge_texts(corpus_table(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return corpus_table(spark, folder, "pages").select("page_id", "url", layout.extract_text(F.col("html")).alias("text"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, decoded again to confirm the round trip."""
    model = piece_model()
    encoded = corpus_table(spark, folder, "documents").select("doc_id", "text", pieces.encode(F.col("text"), model).alias("piece_ids"))
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          pieces.decode(F.col("piece_ids"), model).eqNullSafe(F.col("text")).alias("round_trip"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write whole documents by shard, and return the shard in which each is found."""
    placed = placement.place_rows(corpus_table(spark, folder, "documents"), "doc_id", SHARDS)
    path = f"{run_dir(spark, 'shards')}/documents"
    placement.write_shards(placed, path)
    return placement.read_shards(spark, path, placed).select("doc_id", "source", "shard")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    return repeats.removal_digests(repeats.without_repeats(corpus_table(spark, folder, "documents")))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item."""
    return leaks.find_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by sets of four-word shingles."""
    found = near_copies.near_copies(corpus_table(spark, folder, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")

"""From raw documents to token ids for training.

Every stage takes the documents that the stage before it kept, with the same columns. The
last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import leaks, near_copies, pieces, quality_votes, repeats
from strata.llm.queries import piece_model
from strata.llm.shared import corpus_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier scores under 0.3."""
    model = quality_votes.fit(docs, corpus_table(spark, folder, "labels"), "quality")
    return docs.where(quality_votes.score(F.col("text"), model, docs) >= 0.3)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, and one of its rows if it is repeated."""
    first = near_copies.near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that the corpus has held before."""
    cut = repeats.without_repeats(docs.select("doc_id", "text")).select("doc_id", repeats.kept_text(F.col("kept")).alias("__kept_text"))
    text = F.when(F.col("text").isNotNull(), F.col("__kept_text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.join(cut, "doc_id").select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a copy of a benchmark item."""
    leaked = leaks.find_leaks(docs, corpus_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document."""
    ids = pieces.encode(F.col("text"), piece_model())
    return docs.select("doc_id", "lang", "source", ids.alias("piece_ids")).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark copies", drop_benchmark_copies),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

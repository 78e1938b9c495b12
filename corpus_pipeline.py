"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes the documents its predecessor kept and drops those it rejects. The
stages are written and read again one after the other, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import bpe, decontaminate, near_texts, quality, toxicity
from tablekit.llm.tables import read_table, saved

# A document stays if its toxicity is lower, or its quality at least as high.
TOXIC, GOOD = 0.3, 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an offending sentence."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), "toxic", toxicity.may_learn_toxicity())
    return docs.where(toxicity.score(F.col("text"), spark, model)["score"] < TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"), "quality", quality.may_learn_quality(), ("n_chars",))
    return docs.where(quality.score(F.col("text"), [F.col("n_chars")], spark, model) >= GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group."""
    groups = near_texts.near_duplicates(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    weights = decontaminate.term_weights(docs)
    return docs.where(F.size(decontaminate.find_leaks(F.col("text"), read_table(spark, sf_dir, "benchmark"), weights)) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``token_ids`` to the ids of every text and ``decoded`` to the text they decode to.

    A null or empty text has no ids. Columns that already have these names are replaced.
    """
    tokens = bpe.encode_and_decode(F.col("text"), spark, bpe.read_vocabulary())
    return docs.withColumns({"token_ids": tokens["ids"], "decoded": tokens["decoded"]})


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of Parquet tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

"""Preparing a training corpus: documents in, token ids out.

Each stage takes (spark, docs, folder) and returns a DataFrame; it works on all
that the stage before it kept.  ``run`` writes every stage's result as Parquet
to the shared folder and reads it back, so a lost executor never costs more
than the stage at work.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, exact_dedup, jaccard_join, mixing, toxicity
from marquee.llm.common import columns_of, read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, lets pass."""
    characters = toxicity.character_model(docs)
    model = toxicity.train(docs, read_corpus(spark, folder, "labels"), characters)
    return toxicity.score(docs, model).where("predicted = 0").select(*columns_of(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.mark_copies(docs).where("kept").select(*columns_of(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the order of the mixture, those of small sources repeated up to twice."""
    return mixing.mix(docs).orderBy("position").select(*columns_of(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with its source."""
    return byte_bpe.encode(docs).select(
        "doc_id", "source", F.size("tokens").cast("long").alias("n_tokens"), "tokens"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

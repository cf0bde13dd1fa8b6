"""The corpus operators applied to a folder of tables.

Each function takes (spark, folder) and returns a lazy DataFrame, one row per
document, page or vector unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import fresh_folder
from marquee.llm.byte_bpe import decode, encode
from marquee.llm.common import read_corpus
from marquee.llm.exact_dedup import mark_copies
from marquee.llm.html_template import extract
from marquee.llm.jaccard_join import near_duplicates
from marquee.llm.lexical_search import search
from marquee.llm.mixing import mix
from marquee.llm.one_bit_search import nearest
from marquee.llm.site_quality import learn, score_sites
from marquee.llm.threshold_search import top_matches
from marquee.llm.token_files import read_documents, write_tokens
from marquee.llm.toxicity import character_model, score, train


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents, with digests of their ids and of the decoded bytes."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    tokens = decode(encode(docs).drop("text"))
    return tokens.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle counts of the documents and the groups that near-duplicates form."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones.

    ``held_out`` marks the remaining fifth, by a checksum of the id.
    """
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_corpus(spark, folder, "labels").where(~held_out)
    model = train(docs, labels, character_model(docs))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the temperature mixture draws, in which pass and place."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "epoch", "position")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the token files, with their checksum."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    target = fresh_folder(spark, "sequences")
    found = read_documents(spark, target, write_tokens(docs, target))
    return found.select(
        F.col("key").alias("doc_id"),
        "start",
        F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, its source taken as the host and its language as the path."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    weights = learn(docs, read_corpus(spark, folder, "labels"))
    return score_sites(docs, weights, F.col("source"), F.col("lang")).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest(vectors, F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents whose words match each benchmark item best."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return search(docs, read_corpus(spark, folder, "benchmark"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector, in whole numbers."""
    vectors = read_corpus(spark, folder, "embeddings")
    return top_matches(vectors, F.col("vec_id") % 50 == 0)

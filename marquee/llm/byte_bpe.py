"""Byte-level BPE encoding and decoding with a public rank file.

A split pattern cuts a text into pre-tokens and each is encoded by itself, so
a long text can be cut at any pre-token boundary.  Where those lie depends on
what stands before, so long texts are cut into overlapping chunks that are
pre-tokenised in parallel.  Where a chunk's boundaries meet those of the chunk
before it, both go on alike from there, and there the text is cut.  Chunks
that never meet in their overlap (one endless word, say) are encoded as one
piece.  Decoding concatenates the raw bytes of the ids.

The rank file is read where the job starts and sent to the tasks.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import few_at_a_time, unused, without

# The split pattern published with the rank files.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP = 1 << 10


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes; by default the one in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).read_bytes()


@lru_cache(maxsize=4)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def _encoder(spark, ranks: bytes):
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        encoding = _encoding(shared.value)
        ids = [
            np.array(encoding.encode_ordinary(text or ""), dtype=np.int32)
            for text in few_at_a_time(texts)
        ]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        del ids
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return encode_texts


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Where pre-tokens begin in ``text[start:end]``, read from the text's first character.

    Starts of white space after other characters come alone if there are any:
    they bound pre-tokens under every version of the Unicode tables.
    """
    import regex

    found = [m.start() for m in regex.finditer(PATTERN, text[:end]) if m.start() >= start]
    sure = [p for p in found if p and text[p].isspace() and not text[p - 1].isspace()]
    return sure or found


def _meeting_points(chunk_chars: int, overlap: int):
    """Chunks with their boundaries in the overlap before and the overlap after them."""

    def meet(batches):
        for batch in batches:
            starts = batch["chunk"] * chunk_chars
            batch["head"] = [
                [s + p for p in boundaries(part, 0, overlap)]
                for s, part in zip(starts, batch["part"])
            ]
            # A match that touches the end of the chunk may go on beyond it.
            batch["tail"] = [
                [s + p for p in boundaries(part, chunk_chars, len(part))]
                for s, part in zip(starts, batch["part"])
            ]
            yield batch

    return meet


def pieces(long_texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """(row, text) cut at pre-token boundaries into (row, piece, text)."""
    last = F.floor((F.char_length("text") - 1) / chunk_chars)
    chunks = (
        long_texts.select("row", "text", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
        .select(
            "row",
            "chunk",
            F.expr(f"substring(text, cast(chunk * {chunk_chars} + 1 as int), "
                   f"{chunk_chars + overlap})").alias("part"),
        )
        .repartition("row", "chunk")
        .mapInPandas(
            _meeting_points(chunk_chars, overlap),
            "row long, chunk long, part string, head array<long>, tail array<long>",
        )
    )
    in_order = Window.partitionBy("row").orderBy("chunk")
    start = F.col("chunk") * chunk_chars
    return (
        chunks.withColumn(
            "meet",
            F.when(F.col("chunk") == 0, F.lit(0).cast("long")).otherwise(
                F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
            ),
        )
        # Behind a chunk that never met the one before, no boundary is certain.
        .withColumn("certain", F.min(F.col("meet").isNotNull()).over(in_order))
        .withColumn("from", F.when(F.col("certain"), F.col("meet")).otherwise(start))
        .withColumn(
            "to", F.coalesce(F.lead("from").over(in_order), start + F.char_length("part"))
        )
        .withColumn("piece", F.max(F.when(F.col("certain"), F.col("chunk"))).over(in_order))
        .withColumn(
            "part",
            F.substring("part", (F.col("from") - start + 1).cast("int"),
                        (F.col("to") - F.col("from")).cast("int")),
        )
        .groupBy("row", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
        .select("row", "piece", F.array_join(F.col("parts")["part"], "").alias("text"))
    )


def encode(
    docs: DataFrame,
    ranks: bytes | None = None,
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP,
) -> DataFrame:
    """``docs`` with ``tokens``, the ids of each whole text.

    NULL and empty texts have no ids.  Strings that look like special tokens
    are ordinary text.  A column named ``tokens`` is replaced; an empty table
    gives an empty result.
    """
    docs = without(docs, "tokens")
    encode_texts = _encoder(docs.sparkSession, ranks or read_ranks())
    is_long = F.coalesce(F.char_length(text), F.lit(0)) > chunk_chars + overlap
    short = docs.where(~is_long).withColumn("tokens", encode_texts(F.col(text)))

    (row,) = unused(docs, "_row")
    long = docs.withColumn(row, F.monotonically_increasing_id()).where(is_long)
    encoded = (
        pieces(long.select(F.col(row).alias("row"), F.col(text).alias("text")),
               chunk_chars, overlap)
        .repartition("row", "piece")
        .select("row", "piece", encode_texts("text").alias("ids"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
        .select(F.col("row").alias(row), F.flatten(F.col("parts")["ids"]).alias("tokens"))
    )
    return short.unionByName(long.join(encoded, row).drop(row))


def decode(tokens: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that each row's ids stand for.

    NULL counts as no ids.  A column named ``decoded`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        encoding = _encoding(shared.value)
        return pa.array([encoding.decode_bytes(x or []) for x in few_at_a_time(ids)], pa.binary())

    return without(tokens, "decoded").withColumn("decoded", decode_ids("tokens"))

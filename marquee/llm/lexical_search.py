"""Ranked word search over a length-stratified index.

A word counts for a document by its weight times an impact, which depends only on
how often the document holds the word and on the document's length normaliser.
Documents with one normaliser form a stratum.  Within it, the postings of a word
are in order of frequency, so an impact is computed once for each frequency and
the first posting bounds all others.

The corpus is read once: each document keeps the counts of the words that are
asked for.  Blocks of documents are then indexed and searched where they lie.
For each item, strata are visited in order of their bounds until no other can
reach the best documents found.  Only these leave a block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import few_at_a_time, stored
from marquee.operators.relational import RANK, top_k_per_group

# Words of items that one pass over the corpus may look for; more take more passes.
MAX_WORDS = 2_000_000
# Bytes of a text that are cut into words at once.
PIECE = 1 << 22

# A-Z in lower case; every other ASCII character that is no letter or digit parts words.
_KEPT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def count_words(text: str | None) -> Counter[bytes]:
    """How often each word occurs in a text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_KEPT)
    counts: Counter[bytes] = Counter()
    lo = 0
    while lo < len(data):
        hi = data.find(b" ", lo + PIECE)
        hi = len(data) if hi < 0 else hi
        counts.update(data[lo:hi].split())
        lo = hi
    return counts


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch["item"].to_pylist(), few_at_a_time(batch["text"])):
            counts = count_words(text)
            yield pa.record_batch({
                "item": pa.array([item] * len(counts), pa.int64()),
                "word": pa.array(list(counts), pa.binary()),
                "times": pa.array(list(counts.values()), pa.int64()),
            })


def _ragged(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """All numbers from each ``lo`` up to its ``hi``, one range after the other."""
    n = hi - lo
    return np.arange(n.sum()) + np.repeat(lo - np.cumsum(n) + n, n)


@dataclass(frozen=True)
class Item:
    """What is asked for: word numbers, and each one's weight times its repeats."""

    number: int
    words: np.ndarray
    weights: np.ndarray


class Block:
    """The index of a block of documents.

    ``owner``, ``word`` and ``tf`` say which document holds which word how often.
    """

    def __init__(self, keys: np.ndarray, m: np.ndarray, owner: np.ndarray, word: np.ndarray,
                 tf: np.ndarray):
        self.keys = keys
        normalisers, level = np.unique(m, return_inverse=True)
        self.strata = len(normalisers)
        self.n_words = int(word.max(initial=0)) + 1
        cell = level[owner] * self.n_words + word
        order = np.lexsort((owner, -tf, cell))
        cell, tf, self.owner = cell[order], tf[order], owner[order]
        # One run for each frequency of a word in a stratum.
        new_cell = np.r_[True, cell[1:] != cell[:-1]][: len(cell)]
        runs = np.flatnonzero(new_cell | np.r_[True, tf[1:] != tf[:-1]][: len(cell)])
        often, stratum = tf[runs], normalisers[cell[runs] // self.n_words]
        impact = 1_000_000_000 * often // (1000 * often + 12 * stratum)
        self.impact = np.repeat(impact, np.diff(np.r_[runs, len(cell)]))
        starts = np.flatnonzero(new_cell)
        self.cells = np.r_[cell[starts], -1]
        self.starts = np.r_[starts, len(cell)]

    def search(self, item: Item, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``k`` best documents, best first."""
        inside = item.words < self.n_words
        words, weights = item.words[inside], item.weights[inside]
        wanted = np.arange(self.strata)[:, None] * self.n_words + words
        at = np.searchsorted(self.cells[:-1], wanted)
        held = self.cells[at] == wanted
        highest = np.where(held, self.impact[np.minimum(self.starts[at], len(self.impact) - 1)], 0)
        bounds = (highest * weights).sum(1)
        order = np.argsort(-bounds, kind="stable")
        keys, scores = self.keys[:0], np.empty(0, np.int64)
        done, some = 0, 1
        while done < len(order):
            enough = max(1, scores[k - 1] if len(scores) >= k else 1)
            visit = order[done : done + some]
            visit = visit[bounds[visit] >= enough]
            if not len(visit):
                break
            done, some = done + some, 2 * some
            stratum, word = np.nonzero(held[visit])
            cell = at[visit[stratum], word]
            lo, hi = self.starts[cell], self.starts[cell + 1]
            posting = _ragged(lo, hi)
            total = np.zeros(len(self.keys), np.int64)
            np.add.at(total, self.owner[posting],
                      self.impact[posting] * np.repeat(weights[word], hi - lo))
            better = np.flatnonzero(total >= enough)
            keys, scores = np.r_[keys, self.keys[better]], np.r_[scores, total[better]]
            best = np.lexsort((keys, -scores))[:k]
            keys, scores = keys[best], scores[best]
        return keys, scores


def _one_pass(docs: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """(item, doc_id, score): the best documents for the items of ``words``."""
    spark = docs.sparkSession
    asked = words.groupBy("item").agg(F.collect_list(F.struct("word", "times")).alias("words")).collect()
    numbers: dict[bytes, int] = {}
    for row in asked:
        for word in row["words"]:
            numbers.setdefault(bytes(word["word"]), len(numbers))
    known = spark.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            lengths, found, often, ends = [], [], [], [0]
            for text in few_at_a_time(batch["text"]):
                counts = count_words(text)
                lengths.append(counts.total())
                here = counts.keys() & numbers.keys()
                found += [numbers[w] for w in here]
                often += [counts[w] for w in here]
                ends.append(len(found))
            cuts = pa.array(ends, pa.int32())
            yield pa.record_batch({
                "key": batch["key"], "n": pa.array(lengths, pa.int64()),
                "words": pa.ListArray.from_arrays(cuts, pa.array(found, pa.int32())),
                "often": pa.ListArray.from_arrays(cuts, pa.array(often, pa.int64())),
            })

    counted = stored(
        docs.mapInArrow(count, "key long, n long, words array<int>, often array<long>"), "word-counts")
    whole = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    n_docs, n_words = whole["docs"], whole["words"] or 1
    holders = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())

    def weight(word: bytes) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(numbers[word], 0) + 1)))

    items = spark.sparkContext.broadcast([
        Item(row["item"], np.array([numbers[bytes(w["word"])] for w in row["words"]], np.int64),
             np.array([weight(bytes(w["word"])) * w["times"] for w in row["words"]], np.int64))
        for row in asked
    ])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["words"].value_lengths().to_numpy()
            lengths, place = np.unique(batch["n"].to_numpy(), return_inverse=True)
            m = np.array([75 + 25 * int(n) * n_docs // n_words for n in lengths], np.int64)
            block = Block(
                batch["key"].to_numpy(), m[place], np.repeat(np.arange(len(held)), held),
                batch["words"].flatten().to_numpy().astype(np.int64), batch["often"].flatten().to_numpy(),
            )
            if not len(block.owner) or not items.value:
                continue
            found = [(i.number, *block.search(i, k)) for i in items.value]
            keys, scores = (np.concatenate(x) for x in list(zip(*found))[1:])
            number = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
            yield pa.record_batch({"item": number, "doc_id": keys, "score": scores})

    return counted.where("key IS NOT NULL").mapInArrow(search, "item long, doc_id long, score long")


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", k: int = 20, max_words: int = MAX_WORDS,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best.

    Scores are whole numbers and above 0; ties go to the smaller key.  A NULL text
    has no words.  Each row of ``items`` is answered by itself, also where keys
    repeat.  Documents without a key count in the statistics but are never an
    answer.  The items of one pass have about ``max_words`` words; more items take
    further passes over ``docs``.
    """
    asked = stored(
        items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text"))
        .withColumn("item", F.monotonically_increasing_id()), "items")
    words = stored(
        asked.select("item", "text").mapInArrow(_item_words, "item long, word binary, times long"),
        "item-words")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    passes = max(1, math.ceil(words.count() / max_words))
    turn = F.pmod(F.xxhash64("item"), F.lit(passes))
    found = reduce(DataFrame.union, (
        _one_pass(texts, words.where(turn == i), k) for i in range(passes)))
    best = top_k_per_group(found, ["item"], [F.desc("score"), F.col("doc_id")], k)
    return best.join(asked.select("item", "item_id"), "item").select(
        "item_id", F.col(RANK).alias("rank"), "doc_id", "score")

"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order of their key and laid end to end.
Each file is an Arrow IPC file whose batches hold fixed-size lists: ``tokens``
and ``mask`` (false for the padding behind a file's last token).  All but the
last batch have the same number of rows, so sequence i is found by division
and read from a memory map without copying.  ``ends`` lists the documents that
end in a sequence, with the place behind their last token.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
from collections.abc import Collection
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored

TOKENIZER_FILE = "word_bpe_49k.json"
LENGTH = 2048
BATCH_ROWS = 64
END_ID = 2
# Ids after which a file ends: readers take files whole, of 2 GB at most.
FILE_TOKENS = 1 << 27
# Encoded words that a task remembers.
REMEMBERED = 400_000
# Marks that may join a small letter into one character, but not its capital.
MARKS = re.compile("[\u0300-\u036f]")
STOPS = ".,;:!?"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default the one in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    This tokenizer drops white space and case and never merges across words or
    from a letter to a stop, so a text's ids are those of its space-separated
    parts in a row, and a part's ids those of its word and its stops.  A letter
    that it takes apart may leave a mark, which does merge with a stop.
    """

    def __init__(self, tokenizer: str, dtype: np.dtype):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.dtype = dtype
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if not MARKS.search(text):
            # Lower-cases A-Z alone; the tokenizer does the rest.
            text = text.encode().lower().decode()
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, set(words)
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.dtype)

    def _learn(self, new: set[str]) -> None:
        stopped = {}
        for word in new:
            if word[-1:] in STOPS:
                bare = word.rstrip(STOPS)
                if unicodedata.normalize("NFC", bare[-1:]).lower().isalnum():
                    stopped[word] = bare, word[len(bare):]
        parts = new.difference(stopped).union(*stopped.values()).difference(self.known)
        # Small letters alone are one piece to the tokenizer: its model can take them as they are.
        plain = [p for p in parts if p.isascii() and p.isalpha() and p.islower()]
        ids, cuts = [], [0]
        for part in plain:
            ids += [t.id for t in self.model.tokenize(part)]
            cuts.append(len(ids))
        self._remember(plain, ids, cuts)
        if others := parts.difference(plain):
            # One call for all of them; each id's place tells whose it is.
            found = self.tokenizer.encode(" ".join(others), add_special_tokens=False)
            begins = np.cumsum([0, *(len(p) + 1 for p in others)])
            cuts = np.searchsorted(np.array([o[0] for o in found.offsets], np.int64), begins)
            self._remember(others, found.ids, cuts.tolist())
        for word, (bare, stops) in stopped.items():
            self.known[word] = self.known[bare] + self.known[stops]

    def _remember(self, words: Collection[str], ids: list[int], cuts: list[int]) -> None:
        packed, width = np.array(ids, self.dtype).tobytes(), self.dtype.itemsize
        for word, lo, hi in zip(words, cuts, cuts[1:]):
            self.known[word] = packed[lo * width : hi * width]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, dtype: str) -> WordEncoder:
    return WordEncoder(tokenizer, np.dtype(dtype))


def _schema(dtype: str, length: int) -> pa.Schema:
    end = pa.struct([("key", pa.int64()), ("end", pa.int32())])
    return pa.schema([
        ("tokens", pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("ends", pa.list_(end)),
    ])


def _batch(schema: pa.Schema, tokens: np.ndarray, n: int, ends: list[tuple]) -> pa.RecordBatch:
    """``tokens`` (n of them real) as a batch; ``ends`` has (key, end) within it."""
    length = schema.field("tokens").type.list_size
    rows = len(tokens) // length
    mask = np.arange(len(tokens)) < n
    # A document that ends with a sequence's last token ends at ``length`` there.
    place = np.array([e for _, e in ends], np.int64)
    row = np.maximum(place - 1, 0) // length
    offsets = np.searchsorted(row, np.arange(rows + 1))
    items = pa.StructArray.from_arrays(
        [pa.array([k for k, _ in ends], pa.int64()), pa.array(place - row * length, pa.int32())],
        fields=list(schema.field("ends").type.value_type),
    )
    return pa.record_batch([
        pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
        pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items),
    ], schema=schema)


def _file_system(uri: str):
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


class TokenFile:
    """A file of token sequences in the making."""

    def __init__(self, folder: str, name: str, schema: pa.Schema, dtype: str):
        self.name, self.schema, self.dtype = name, schema, dtype
        self.system, self.path = _file_system(f"{folder}/{name}")
        self.system.create_dir(os.path.dirname(self.path), recursive=True)
        # Written under a name of its own: a task may run twice.
        self.own = f"{self.path}.{uuid.uuid4().hex}"
        self.out = self.system.open_output_stream(self.own)
        self.writer = pa.ipc.new_file(self.out, schema)
        self.length = schema.field("tokens").type.list_size
        self.waiting: list[np.ndarray] = []
        self.ends: list[tuple] = []
        self.held = self.total = 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        """Append a document; full batches are written at once."""
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        self.ends.append((key, self.held))
        block = BATCH_ROWS * self.length
        if self.held >= block:
            flat = np.concatenate(self.waiting)
            while self.held >= block:
                here = [e for e in self.ends if e[1] <= block]
                self.writer.write_batch(_batch(self.schema, flat[:block], block, here))
                flat, self.held = flat[block:], self.held - block
                self.ends = [(k, e - block) for k, e in self.ends[len(here):]]
            self.waiting = [flat]

    def close(self) -> pd.DataFrame:
        """Write the rest, give the file its name and describe it."""
        if self.held:
            flat = np.concatenate([*self.waiting, np.zeros(-self.held % self.length, self.dtype)])
            self.writer.write_batch(_batch(self.schema, flat, self.held, self.ends))
        self.writer.close()
        self.out.close()
        self.system.move(self.own, self.path)
        return pd.DataFrame({"name": [self.name], "n_tokens": [self.total]})


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    length: int = LENGTH,
    files: int | None = None,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Encode every text into files under the new folder ``folder``.

    ``end_id`` follows each document; a NULL or empty text is that id alone.
    NULL keys come first and rows of one key in the order of their texts.
    Returns (name, n_tokens), one row for each file; names are in the order of the
    documents.  ``files`` tasks write them, by default as many as the session has
    shuffle partitions.  Each begins another file after the document that brings
    one to ``file_tokens`` ids.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or read_tokenizer()
    shared = spark.sparkContext.broadcast(tokenizer)
    from tokenizers import Tokenizer

    size = Tokenizer.from_str(tokenizer).get_vocab_size()
    dtype = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    schema = _schema(dtype, length)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches):
        task, number = TaskContext.get().partitionId(), count()
        file = None
        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                if file is not None and file.total >= file_tokens:
                    yield file.close()
                    file = None
                if file is None:
                    encoder = _encoder(shared.value, dtype)
                    name = f"part-{task:06d}-{next(number):06d}.arrow"
                    file = TokenFile(folder, name, schema, dtype)
                ids = np.append(encoder.encode(t), np.array([end_id], dtype))
                file.add(None if pd.isna(k) else int(k), ids)
        if file is not None:
            yield file.close()

    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange(files, F.col("key").asc_nulls_first())
        .sortWithinPartitions(F.col("key").asc_nulls_first(), "text")
    )
    return stored(
        ordered.mapInPandas(write, "name string, n_tokens long"),
        "token-files",
    )


def read_documents(spark: SparkSession, folder: str, written: DataFrame) -> DataFrame:
    """(key, start, tokens) of every document, read back from the files.

    ``start`` counts the ids of all documents before it.
    """
    in_order = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, so a single task can add them up.
    starts = written.select(
        "name", F.coalesce(F.sum("n_tokens").over(in_order), F.lit(0)).alias("before")
    )

    def read(batches):
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                file = pa.ipc.open_file(pa.BufferReader(content))
                begun: list[np.ndarray] = []
                start = 0
                for i in range(file.num_record_batches):
                    part = file.get_batch(i)
                    length = part.schema.field("tokens").type.list_size
                    flat = part.column("tokens").flatten().to_numpy()
                    ends = part.column("ends")
                    row = np.repeat(np.arange(len(part)), ends.value_lengths().to_numpy())
                    keys, place = ends.flatten().flatten()
                    lo, rows = 0, []
                    for k, hi in zip(keys.to_pylist(), row * length + place.to_numpy()):
                        ids = np.concatenate([*begun, flat[lo:hi]])
                        begun, lo = [], hi
                        rows.append((name, k, start, ids.astype("<u4").tobytes()))
                        start += len(ids)
                    begun.append(flat[lo:])
                    yield pd.DataFrame(rows, columns=["name", "key", "start", "tokens"]).astype(
                        {"key": "Int64"})

    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.arrow").load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
        .mapInPandas(read, "name string, key long, start long, tokens binary")
        .join(F.broadcast(starts), "name")
        .select("key", (F.col("before") + F.col("start")).alias("start"), "tokens")
    )

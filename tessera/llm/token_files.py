"""Token ids as Arrow files of equal-length sequences, for random access.

Texts are encoded in ``doc_id`` order and packed end to end. Every record batch
holds two fixed-size lists per row, the ids and a mask that is false on padding,
so a reader maps the file and takes any sequence without copying or decoding.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.texts import fresh_folder, read, saved, whole_text

SEQUENCE = 1024
ROWS = 512  # sequences of one record batch
WORD_STARTS = re.compile(r"(?= \S)|(?<=[^\W\d_])(?=[.,;:!?#$%&*])")
KNOWN_WORDS = 2_000_000  # about 400 MB; words met later are encoded each time


class KnownWords(dict):
    """Ids of each piece of text as bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        code = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = code
        return code


class WordwiseEncoder:
    """Ids of whole texts; each different word is encoded once.

    A byte-level vocabulary never merges across a space that starts a word, or
    between a word and its closing punctuation, so a text's ids are those of
    the pieces between them.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.known = KnownWords(tokenizer)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, WORD_STARTS.split(text))), np.uint32)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordwiseEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return WordwiseEncoder(Tokenizer.from_str(definition))


class SequenceWriter:
    """Packs ids into one Arrow file; the last sequence is padded with zeros."""

    def __init__(self, path: str, vocabulary: int, length: int = SEQUENCE):
        store, name = fs.FileSystem.from_uri(path)
        ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
        self.dtype, self.length = ids.to_pandas_dtype(), length
        self.schema = pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.held: list[np.ndarray] = []
        self.waiting = self.written = 0

    def add(self, ids: np.ndarray) -> int:
        """Append one text's ids; return the position of the first."""
        at = self.written + self.waiting
        self.held.append(ids.astype(self.dtype))
        self.waiting += len(ids)
        if self.waiting >= ROWS * self.length:
            self._flush(self.waiting // (ROWS * self.length) * ROWS)
        return at

    def _flush(self, rows: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.empty(0, self.dtype)
        now, later = ids[: rows * self.length], ids[rows * self.length :]
        for begin in range(0, rows, ROWS):
            part = now[begin * self.length : (begin + ROWS) * self.length]
            size = min(ROWS, rows - begin) * self.length
            mask = np.arange(size) < len(part)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (np.pad(part, (0, size - len(part))), mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.held, self.waiting = [later], len(later)
        self.written += len(now)

    def close(self) -> None:
        if self.waiting:
            self._flush(-(-self.waiting // self.length))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the sequences of one file, and to ids by position."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size
        self.now: tuple[int, pa.RecordBatch] | None = None

    def _batch(self, number: int) -> pa.RecordBatch:
        if self.now is None or self.now[0] != number:
            self.now = number, self.file.get_batch(number)
        return self.now[1]

    def sequence(self, row: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence, both views of the file."""
        batch, at = self._batch(row // ROWS), row % ROWS * self.length
        return batch["ids"].values.to_numpy()[at : at + self.length], batch["mask"].values[at : at + self.length]

    def ids(self, start: int, count: int) -> np.ndarray:
        """Ids from a position in the file's stream on."""
        size, parts = ROWS * self.length, []
        while count:
            values = self._batch(start // size)["ids"].values.to_numpy()[start % size :][:count]
            parts.append(values)
            start, count = start + len(values), count - len(values)
        return np.concatenate(parts)

    def close(self) -> None:
        self.source.close()


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = SEQUENCE) -> DataFrame:
    """Encode every text, write the files and return their index.

    The index has one row per document: ``doc_id, part, file, at, n_tokens``,
    where ``at`` is the position in the file's stream of ids. Files ascend with
    ``part``; rows without a ``doc_id`` come first. A missing text counts as
    empty and takes the end id alone. Files stand in a new folder under the
    session's shared folder; a repeated task writes a file of its own, and the
    index names the one that counts.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer.to_str())  # one vocabulary, a few MB
    vocabulary, folder = tokenizer.get_vocab_size(), fresh_folder(spark, "token-files")
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition.value), TaskContext.get().partitionId()
        path, writer = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow", None
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id))
                writer = writer or SequenceWriter(path, vocabulary, length)
                rows.append((writer.add(ids), len(ids)))
            at, size = np.array(rows, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.full(len(at), part)), pa.array([path] * len(at), pa.string()), pa.array(at), pa.array(size)], ["doc_id", "part", "file", "at", "n_tokens"])
        if writer:
            writer.close()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(in_order.mapInArrow(encode, "doc_id long, part long, file string, at long, n_tokens long"), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the files.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))  # one row per file
    before = sizes.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = reader = None
        for batch in batches:
            sums = []
            for file, at, size in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != path:
                    if reader:
                        reader.close()
                    path, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.ids(at, size).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["at"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "part", "at", "n_tokens", "ids_crc32"])

    rows = index.repartition("file").sortWithinPartitions("file", "at")
    checked = rows.mapInArrow(check, "doc_id long, part long, at long, n_tokens long, ids_crc32 long")
    return checked.join(before, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe each from what was written."""
    return encoded(read(spark, root, "documents"))


def encoded(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token files of the documents, written and read back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(documents, path))

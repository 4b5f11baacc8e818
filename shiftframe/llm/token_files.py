"""Training sequences of token ids in Arrow stream files, and reading them back.

A file is one Arrow IPC stream whose batches all have ``BATCH`` rows but the
last.  A row is a sequence: ``tokens``, a fixed-size list of ids, and ``mask``,
true where the list holds a token and false where the last sequence is padded.
Mapped into memory, the lists of a batch are one block that numpy reads without
a copy, and sequence i is row i % BATCH of batch i // BATCH:

    with pa.memory_map(path) as file:
        batches = list(pa.ipc.open_stream(file))
        tokens = batches[i // BATCH]["tokens"].flatten().to_numpy().reshape(-1, length)

Documents follow each other in the order of their ids, without gaps in a file.
The schema's metadata lists the documents of the file and where they end.  Files
are written and read by Spark, so they can lie in any store that it reaches.  A
line feed follows each stream, which ends with a marker of its own.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Ids per sequence, sequences per batch, ids per file (about; a document is never cut).
LENGTH, BATCH, FILE_TOKENS = 1024, 1024, 4_000_000
#: Bytes of text a task encodes at a time: memory only.
TEXT_BYTES = 8_000_000
#: Latin letters whose lower case all libraries agree on, and marks that neither begin a short form nor a special token.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-\u012f\u0131-\u024f", r"!-&(-/:;=-@\[-`{-~"
#: Most words: letters and then marks, which are encoded apart.
WORD = f"^(?P<letters>[{LETTERS}]*)(?P<marks>[{MARKS}]*)$"
#: What is encoded as one piece, once it is in lower case.
PIECE = f"^([{LETTERS}]*|[{MARKS}]*)$"


def _slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]


class WordTokenizer:
    """Token ids of whole texts by a tokenizer for lower-case words.

    It drops white space and encodes each word, digit and run of marks by
    itself.  So the library is given every distinct part of the texts once, and
    texts are put together from these by their places in arrays.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the work
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # The model reads bytes, each written as a letter.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x250)}

    def _parts(self, parts: pa.Array) -> Iterator[bytes]:
        """The ids of each part; single pieces need only the tokenizer's model, which is several times as fast."""
        single = pc.match_substring_regex(parts, PIECE)
        others = parts.filter(pc.invert(single))
        encoded = (x for at in range(0, len(others), 5000) for x in self.tokenizer.encode_batch_fast(
            others.slice(at, 5000).to_pylist(), add_special_tokens=False))
        model = self.tokenizer.model
        for part, is_single in zip(parts.to_pylist(), single.to_pylist()):
            if is_single:
                ids = [x.id for x in model.tokenize(part if part.isascii() else part.translate(self.letters))]
            else:
                ids = next(encoded).ids
            yield array(self.dtype.char, ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text ends."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        found = pc.extract_regex(words.dictionary, WORD)
        # Any other word is one part, for the library to split.
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(found, "letters")), words.dictionary)
        marks = pc.coalesce(pc.struct_field(found, "marks"), "")
        parts = pa.concat_arrays([letters, marks]).dictionary_encode()
        ids = list(self._parts(parts.dictionary))
        sizes = np.array([len(x) for x in ids], np.int64) // self.dtype.itemsize
        both = parts.indices.to_numpy().reshape(2, -1).T
        of_words = _slices(np.frombuffer(b"".join(ids), self.dtype), (np.cumsum(sizes) - sizes)[both].ravel(), sizes[both].ravel())
        sizes, at = sizes[both].sum(axis=1), words.indices.to_numpy()
        tokens = _slices(of_words, (np.cumsum(sizes) - sizes)[at], sizes[at])
        ends = np.append(0, np.cumsum(sizes[at]))[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(tokens, ends, end_id), ends + np.arange(1, len(ends) + 1)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _stream(tokens: np.ndarray, ends: np.ndarray, keys: pa.Array, order: tuple[int, int], length: int) -> bytes:
    """One file: the ids of some documents, cut into sequences."""
    rows = -(-len(tokens) // length)
    padded = np.zeros(rows * length, tokens.dtype)
    padded[:len(tokens)] = tokens
    mask = np.arange(rows * length) < len(tokens)
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, mask)]
    about = pa.RecordBatch.from_arrays([keys, pa.array(ends, pa.int64())], names=["document", "end"])
    schema = pa.schema([("tokens", columns[0].type), ("mask", columns[1].type)], metadata={
        "documents": about.serialize().hex(), "columns": about.schema.serialize().hex(),
        "order": f"{order[0]} {order[1]}"})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as out:
        out.write_table(pa.Table.from_arrays(columns, schema=schema), max_chunksize=BATCH)
    return sink.getvalue().to_pybytes()


def write(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
          text_col: str = "text", length: int = LENGTH) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, to a new folder.

    Documents are ordered by id, nulls first; rows with one id keep any order.
    A null text counts as empty.  Other columns are left out, and an empty table
    gives a folder without documents.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        part, number = TaskContext.get().partitionId(), 0
        ids, ends, keys, size = [], [], [], 0

        def out() -> pa.RecordBatch:
            stream = _stream(np.concatenate(ids), np.concatenate(ends), pa.concat_arrays(keys), (part, number), length)
            return pa.RecordBatch.from_pydict({"stream": pa.array([stream], pa.binary())})

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
            at = 0
            while at < len(batch):
                upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TEXT_BYTES, "right")))
                found, stops = tokenizer.encode(batch["text"].slice(at, upto - at), end_id)
                ids.append(found)
                ends.append(size + stops)
                keys.append(batch["id"].slice(at, upto - at))
                size += len(found)
                at = upto
                if size >= FILE_TOKENS:
                    yield out()
                    ids, ends, keys, size, number = [], [], [], 0, number + 1
        if ids:
            yield out()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    streams = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "stream binary")
    # One row a file; Spark's text writer passes the bytes on as they are.
    streams.select(F.col("stream").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(folder)


def _open(content: pa.Scalar) -> tuple[pa.RecordBatchStreamReader, pa.RecordBatch, list[int]]:
    """A file's stream, its documents with their ends, and its place among the files."""
    stream = pa.ipc.open_stream(content.as_buffer())
    about = {k.decode(): v.decode() for k, v in stream.schema.metadata.items()}
    schema = pa.ipc.read_schema(pa.py_buffer(bytes.fromhex(about["columns"])))
    documents = pa.ipc.read_record_batch(pa.py_buffer(bytes.fromhex(about["documents"])), schema)
    return stream, documents, [int(x) for x in about["order"].split()]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            _, documents, (part, number) = _open(content)
            yield pa.RecordBatch.from_pydict({"part": [part], "number": [number], "size": documents["end"][-1:]})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            stream, documents, (part, number) = _open(content)
            tokens = np.concatenate([x["tokens"].flatten().to_numpy() for x in stream])
            ends = documents["end"].to_numpy()
            starts = np.append(0, ends[:-1])
            for at in range(0, len(ends), 1000):
                some = slice(at, at + 1000)
                ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[some], ends[some])]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(ids), part), "number": np.full(len(ids), number),
                    "document": documents["document"][some], "start": starts[some],
                    "n_tokens": (ends - starts)[some], "tokens": pa.array(ids, pa.binary())})


def read(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """The documents in a folder of token files: ``document``, ``start``, ``n_tokens``, ``tokens``.

    ``start`` is the number of ids in all documents before; ``tokens`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    # One row per file to add up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.mapInArrow(_sizes, "part long, number long, size long").select(
        "part", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    rows = files.mapInArrow(
        _documents, f"part long, number long, document {id_type}, start long, n_tokens long, tokens binary")
    return rows.join(F.broadcast(offsets), ["part", "number"]).select(
        "document", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "tokens")

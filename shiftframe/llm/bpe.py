"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each task.

Spark deals the documents out; a task splits its texts by the tokenizer's
pattern and hands the words it has not met to a recursive query.  That keeps a
row per word and position, joins neighbouring tokens to the merge table and
contracts the leftmost pair of the lowest rank in each word, until no pair is
left.  Decoding joins ids to their bytes and puts these together again with an
aggregation ordered by position.

Token ids travel as binary values of little-endian unsigned 32-bit integers:
``numpy.frombuffer(value, "<u4")`` reads them without a copy.
"""

from __future__ import annotations

import base64
import re
import tempfile
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shiftframe.llm.text import free_name

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ADJACENT_SPACES = re.compile(r"\s\s")
#: Bytes of text taken at a time, words remembered by a worker, rows of one recursive
#: query, tokens decoded at a time: they bound memory, not what is processed.
TEXT_BYTES, KNOWN_WORDS, QUERY_ROWS, DECODE_TOKENS = 8_000_000, 300_000, 400_000, 1_000_000
#: From this many bytes on, a word contracts all places of its lowest pair at once.
LONG_WORD = 64

# A row's key k holds the word above 32 bits of position.  Each turn of the recursion takes
# the rows of the turn before; step -1 marks words without a pair left, which take no further
# part, and {depth} those that the next query goes on with.
CONTRACT = """
WITH RECURSIVE steps AS (
    SELECT k, token, 0::BIGINT AS step FROM symbols
  UNION ALL (
    WITH active AS (SELECT * FROM steps WHERE step BETWEEN 0 AND {depth} - 1),
    pairs AS (
        SELECT k, next_k, n, merged, settled, (merged << 32) | (k & 4294967295) AS place
        FROM (SELECT k, lead(k) OVER (ORDER BY k) AS next_k, {row} AS n,
                     (token << 20) | lead(token) OVER (ORDER BY k) AS pair FROM active)
        JOIN merges USING (pair)
        WHERE k >> 32 = next_k >> 32),
    lowest AS (
        SELECT k >> 32 AS word, min(place) AS first, arg_min(next_k, place) AS gone
        FROM pairs GROUP BY 1)
    {contraction}))
SELECT k, token, step FROM steps WHERE step IN (-1, {depth}) ORDER BY k
"""
#: Contract the leftmost place of each word's lowest pair.
LEFTMOST = """
    SELECT k, CASE WHEN k & 4294967295 = first & 4294967295 THEN first >> 32 ELSE token END,
           CASE WHEN word IS NULL THEN -1 ELSE step + 1 END
    FROM active LEFT JOIN lowest ON k >> 32 = word
    WHERE k IS DISTINCT FROM gone
"""
#: Contract all places of that pair, of overlapping ones every other.  This gives what one after
#: the other gives if no pair with the new token ranks lower (merges.settled).
ALL_PLACES = """
    , places AS (
        SELECT k, next_k, merged, n - row_number() OVER (PARTITION BY word ORDER BY k) AS run
        FROM pairs JOIN lowest ON k >> 32 = word AND merged = first >> 32
        WHERE settled OR place = first),
    taken AS (
        SELECT k AS at_k, next_k AS gone_k, merged FROM places
        QUALIFY row_number() OVER (PARTITION BY k >> 32, run ORDER BY k) % 2 = 1)
    SELECT k, coalesce(t.merged, token), CASE WHEN word IS NULL THEN -1 ELSE step + 1 END
    FROM active LEFT JOIN lowest ON k >> 32 = word
    LEFT JOIN taken t ON k = t.at_k LEFT JOIN taken g ON k = g.gone_k
    WHERE g.gone_k IS NULL
"""


def read_ranks(path: str) -> tuple[dict[bytes, int], np.ndarray]:
    """The tokens of a ``.tiktoken`` file with their ranks, and the merge table.

    Its rows are both tokens of a pair, the token they merge into, and whether no
    pair with that token ranks lower.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    merges = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], dtype=np.int64).reshape(-1, 3)
    a, b, merged = merges.T
    settled = ~np.isin(merged, np.concatenate([a[merged < a], b[merged < b]]))
    return ranks, np.column_stack([merges, settled])


class Coder:
    """Encodes and decodes batches of texts in one process."""

    def __init__(self, vocabulary: tuple[dict[bytes, int], np.ndarray]):
        self.ranks, merges = vocabulary
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.piece = regex.compile(PATTERN)
        # Words by themselves, and words after a space: with the ids of their tokens.
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        # A folder of its own, also beside other workers, which goes with the coder.
        self.spill = tempfile.TemporaryDirectory(prefix="duckdb-")
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": self.spill.name})
        tokens = pa.table({"token": pa.array(self.ranks.values(), pa.int64()),
                           "piece": pa.array(self.ranks.keys(), pa.binary())})
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM tokens")
        a, b, merged, settled = merges.T
        pairs = pa.table({"pair": (a << 20) | b, "merged": merged, "settled": settled.astype(bool)})
        self.db.execute("CREATE TABLE merges AS SELECT * FROM pairs")

    def _contract(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, from its bytes."""
        found = [b""] * len(words)
        long = len(words[0]) >= LONG_WORD
        lengths = np.array([len(w) for w in words])
        flat = np.frombuffer(b"".join(words), dtype=np.uint8)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        k, token = (np.repeat(np.arange(len(words)), lengths) << 32) | place, self.of_byte[flat]
        while len(k):
            symbols = pa.table({"k": k, "token": token})
            depth = min(LONG_WORD, max(4, 10 * QUERY_ROWS // len(k)))
            rows = self.db.sql(CONTRACT.format(
                depth=depth, row="row_number() OVER (ORDER BY k)" if long else "0",
                contraction=ALL_PLACES if long else LEFTMOST)).to_arrow_table()
            del symbols
            k, token, step = (rows[c].to_numpy() for c in ("k", "token", "step"))
            done = step < 0
            word, ids = k[done] >> 32, token[done].astype("<u4")
            cuts = np.flatnonzero(np.diff(word, prepend=-1))
            for at, end in zip(cuts, [*cuts[1:], len(word)]):
                found[word[at]] = ids[at:end].tobytes()
            k, token = k[~done], token[~done]
        return found

    def _learn(self, seen: Iterable[str], after_space: bool) -> None:
        """Remember the ids of words that are new."""
        known = self.known[after_space]
        pieces = {w: self.piece.findall(" " + w if after_space else w) for w in seen if w not in known}
        ids = {}
        words = []
        for piece in {p for found in pieces.values() for p in found}:
            raw = piece.encode()
            if raw in self.ranks:
                ids[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                words.append((len(raw), piece, raw))
        words.sort()
        start = size = 0
        for at, (length, _, _) in enumerate(words):
            size += length
            last = at + 1 == len(words)
            # Long words, and words of more than a query's rows, go on their own.
            if last or size >= QUERY_ROWS or length < LONG_WORD <= words[at + 1][0]:
                part = words[start:at + 1]
                ids |= zip([p for _, p, _ in part], self._contract([raw for _, _, raw in part]))
                start, size = at + 1, 0
        known |= {w: b"".join([ids[p] for p in found]) for w, found in pieces.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        # Where single spaces part the words, no piece reaches over them: each word is looked
        # up whole.  Other texts are split by the full pattern.
        simple = [not ADJACENT_SPACES.search(t) for t in texts]
        alone: set[str] = set()
        spaced: set[str] = set()
        for text, easy in zip(texts, simple):
            words = text.split(" ") if easy else self.piece.findall(text)
            alone.update(words[:1] if easy else words)
            if easy:
                spaced.update(words[1:])
        if sum(map(len, self.known)) > KNOWN_WORDS:
            self.known = ({}, {})
        self._learn(alone, False)
        self._learn(spaced, True)
        starts, rest = self.known[0].__getitem__, self.known[1].__getitem__
        ids = []
        for text, easy in zip(texts, simple):
            words = text.split(" ") if easy else self.piece.findall(text)
            ids.append(b"".join([starts(words[0]), *map(rest, words[1:])] if easy else map(starts, words)))
        return ids

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        found = [b""] * len(ids)
        batch: list[tuple[int, np.ndarray]] = []
        for i, value in enumerate(ids):
            tokens = np.frombuffer(value, "<u4")
            for at in range(0, len(tokens), DECODE_TOKENS):
                batch.append((i, tokens[at:at + DECODE_TOKENS]))
        start = size = 0
        for at, (_, tokens) in enumerate(batch):
            size += len(tokens)
            if size >= DECODE_TOKENS or at + 1 == len(batch):
                part = batch[start:at + 1]
                for (i, _), piece in zip(part, self._join([t for _, t in part])):
                    found[i] += piece
                start, size = at + 1, 0
        return found

    def _join(self, ids: list[np.ndarray]) -> list[bytes]:
        tokens = pa.table({"text": np.repeat(np.arange(len(ids)), [len(x) for x in ids]),
                           "token": np.concatenate(ids).astype(np.int64), "pos": np.arange(sum(map(len, ids)))})
        rows = self.db.sql("""
            SELECT text, list(piece ORDER BY pos) AS pieces, count(*) AS n
            FROM tokens LEFT JOIN vocabulary USING (token) GROUP BY text ORDER BY text""").to_arrow_table()
        del tokens
        found = []
        for pieces in rows["pieces"].chunks:
            values, cuts = pieces.values, pieces.offsets.to_numpy()
            if values.null_count:
                raise ValueError("a token id is not in the vocabulary")
            data = memoryview(values.buffers()[2])
            offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:]
            found += [data[a:b].tobytes() for a, b in zip(offsets[cuts[:-1]], offsets[cuts[1:]])]
        return found


def _with_columns(docs: DataFrame, ranks_path: str, column: str, keep: list[str] | None, make,
                  added: list[StructField]) -> DataFrame:
    """Columns of ``docs`` and those that ``make(coder, values)`` gives for slices of one column."""
    names = {f.name for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    value = free_name(docs, "value")
    docs = docs.select(F.col(f"`{column}`").alias(value), *[F.col(f"`{c}`") for c in kept])
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ranks.value)  # for this task only: idle workers keep what is global
        for batch in batches:
            sizes = np.cumsum([len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(0)] or [0])
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TEXT_BYTES, "right")))
                part = batch.slice(at, end - at)
                values = part.column(0).to_pylist()
                columns = [pa.array(c, t) for c, t in zip(make(coder, values), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *columns], names=out)
                at = end

    kinds = [pa.int64() if isinstance(f.dataType, LongType) else pa.binary() for f in added]
    schema = StructType([*docs.schema.fields[1:], *added])
    out = schema.names
    return docs.mapInArrow(run, schema)


TOKENS = [StructField("tokens", BinaryType()), StructField("n_tokens", LongType())]


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the token ids of each text: ``tokens`` (binary) and ``n_tokens``.

    A null text counts as empty and has no tokens.  Texts that look like special
    tokens are ordinary text.  The columns ``keep`` stay as they are, by default
    all; columns named like the new ones are replaced.
    """
    def make(coder: Coder, texts: list[str | None]):
        ids = coder.encode([t or "" for t in texts])
        return ids, [len(i) // 4 for i in ids]

    return _with_columns(docs, ranks_path, text_col, keep, make, TOKENS)


def decode(tokens: DataFrame, ranks_path: str, tokens_col: str = "tokens",
           keep: list[str] | None = None) -> DataFrame:
    """``tokens`` with ``decoded``: the UTF-8 bytes that the ids stand for; null ids give none.

    An id that the vocabulary lacks is an error.
    """
    return _with_columns(tokens, ranks_path, tokens_col, keep,
                         lambda coder, ids: [coder.decode([i or b"" for i in ids])],
                         [StructField("decoded", BinaryType())])


def encode_and_decode(docs: DataFrame, ranks_path: str, text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """``encode`` and ``decode`` in one pass, so that the ids don't travel between processes twice."""
    def make(coder: Coder, texts: list[str | None]):
        ids = coder.encode([t or "" for t in texts])
        return ids, [len(i) // 4 for i in ids], coder.decode(ids)

    return _with_columns(docs, ranks_path, text_col, keep, make, [*TOKENS, StructField("decoded", BinaryType())])

"""Remove word passages that occur elsewhere, with automata of the repeated phrases.

1. Every window of ``length`` words is represented by the least hash of its short
   word runs.  Equal windows have equal ones, so a window whose representative
   occurs once in the corpus is unique; this spares most windows the count.
2. The others are counted by hash.  Those seen twice or more are the phrases.
3. Documents are dealt into parts.  For each part an Aho-Corasick automaton is
   compiled from the phrases that its documents are covered with, and all its
   documents run through it, word by word, to find every occurrence.

A phrase that is in thousands of documents is one row per part in the counts,
and one pattern per automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words in the runs that represent a window, and bytes of text in a part of the documents.
RUN, PART_BYTES = 6, 8_000_000
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)


def _rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes."""
    if len(codes) < length:
        return np.empty(0, np.uint64)

    def powers(base: int) -> np.ndarray:
        steps = np.full(len(codes), base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    sums = np.append(np.uint64(0), np.cumsum(codes * powers(BASE)))
    found = (sums[length:] - sums[:-length]) * powers(BACK)[:len(codes) - length + 1]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


class Texts:
    """The words of some texts as numbers, one text after the other."""

    def __init__(self, texts: pa.Array, length: int):
        numbers: dict[bytes, int] = {}
        self.words = [(t.as_py() or "").encode().split() for t in texts]  # on bytes: ASCII white space only
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.ids = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in self.words for w in ws),
                               np.int64, self.sizes.sum())
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        codes = hashes[self.ids]
        self.of = np.repeat(np.arange(len(self.words)), self.sizes)
        # Windows that lie within one text: where they start, their hash and their representative.
        self.windows = _rolling(codes, length)
        last = length - 1
        self.starts = np.flatnonzero(self.of[:len(self.windows)] == self.of[last:])
        self.windows = self.windows[self.starts]
        self.runs = _rolling(codes, RUN)
        self.least = np.empty(0, np.uint64)
        if len(self.starts):
            least = self.runs
            width = 1
            while width < length - RUN + 1:  # minima of ever wider spans
                step = min(width, length - RUN + 1 - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            self.least = least[self.starts]


def _in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _repeated(counts: DataFrame) -> DataFrame:
    """Of rows (part, code, n), those whose code is there twice or more over all parts."""
    # A code has one row per part at most, whatever its number of occurrences.
    total = F.sum("n").over(Window.partitionBy("code"))
    return counts.withColumn("total", total).filter("total > 1").select("part", "code")


def _sorted(codes: pa.Table) -> np.ndarray:
    return np.sort(codes["code"].to_numpy().view(np.uint64))


def _counts(part: int | np.ndarray, codes: np.ndarray) -> pa.Table:
    values, n = np.unique(codes, return_counts=True)
    return pa.table({"part": np.full(len(values), part, np.int64), "code": values.view(np.int64), "n": n})


def remove_repeated(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are separated by ASCII white space.  A word is removed if a window of
    ``length`` words around it also starts anywhere else, in this text or
    another; all copies go, and windows are judged on the texts as they come.
    The words that stay are joined by single spaces.  Null texts have no words;
    rows with a null or repeated id count like others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(parts)))

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]])
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(weights, (weights[at - 1] if at else 0) + PART_BYTES, "right")))
                texts = Texts(batch["text"].slice(at, end - at), length)
                part = batch["part"].slice(at, end - at).to_numpy()[texts.of[:len(texts.runs)]]
                here = _in(texts.runs, np.unique(texts.least))
                order = np.argsort(part[here], kind="stable")
                codes, part = texts.runs[here][order], part[here][order]
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                for a, b in zip(cuts, np.append(cuts[1:], len(part))):
                    yield from _counts(part[a], codes[a:b]).to_batches()
                at = end

    kinds = "part long, code long, n long"
    runs = rows.mapInArrow(representatives, kinds).groupBy("part", "code").agg(F.sum("n").alias("n"))

    def count(texts: pa.Table, codes: pa.Table) -> pa.Table:
        if not len(texts):
            return _counts(0, np.empty(0, np.uint64))
        found = Texts(texts["text"].combine_chunks(), length)
        return _counts(texts["part"][0].as_py(), found.windows[_in(found.least, _sorted(codes))])

    windows = rows.groupBy("part").cogroup(_repeated(runs).groupBy("part")).applyInArrow(count, kinds)

    def locate(texts: pa.Table, codes: pa.Table) -> pa.Table:
        found = Texts(texts["text"].combine_chunks(), length)
        covered = np.zeros(len(found.ids) + 1, np.int64)
        hits = found.starts[_in(found.windows, _sorted(codes))]
        if len(hits):
            # Each run of phrases in a text is covered by every length-th of them and the last.
            new = np.diff(hits, prepend=-2) != 1
            first = np.maximum.accumulate(np.where(new, hits, 0))
            cover = hits[((hits - first) % length == 0) | np.append(new[1:], True)]
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
            for at in cover.tolist():
                automaton.add_word(tuple(found.ids[at:at + length].tolist()))
            automaton.make_automaton()
            start = 0
            for size in found.sizes.tolist():
                if size >= length:
                    ends = [end for end, _ in automaton.iter(tuple(found.ids[start:start + size].tolist()))]
                    ends = np.array(ends, dtype=np.int64) + start + 1
                    np.add.at(covered, ends - length, 1)
                    np.add.at(covered, ends, -1)
                start += size
        gone = np.cumsum(covered[:-1]) > 0
        removed = np.bincount(found.of[gone], minlength=len(found.sizes))
        kept, start = [], 0
        for words in found.words:
            stay = ~gone[start:start + len(words)]
            kept.append(b" ".join([w for w, s in zip(words, stay.tolist()) if s]).decode())
            start += len(words)
        return pa.table({"id": texts["id"], "n_words": found.sizes, "n_removed": removed, "kept_text": pa.array(kept, pa.string())})

    schema = rows.select("id").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return (rows.groupBy("part").cogroup(_repeated(windows).groupBy("part")).applyInArrow(locate, schema)
            .withColumnRenamed("id", id_col))

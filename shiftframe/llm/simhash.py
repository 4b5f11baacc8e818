"""Near-duplicate texts by SimHash fingerprints and a self-join of their binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shiftframe.llm.graph import components
from shiftframe.llm.text import free_name
from shiftframe.session import materialize

#: Bits of a trie's upper part that Spark deals out, at least; deeper for more than 2^24
#: fingerprints, so that a task holds about 2^19 of them.
TOP_BITS, TASK_BITS = 6, 18
#: Node pairs that a task expands at a time.
FRONTIER = 1_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 for no words.

    A-Z count as a-z.  A bit is 1 if it is set in over half of the shingles'
    XXH64 hashes (seed 42); a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    plain = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[:len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) and ``simhash``, a long."""
    kept = [c for c in (docs.columns if keep is None else keep) if c != "simhash"]
    value = free_name(docs, "value")
    source = docs.select(F.col(f"`{text_col}`").alias(value), *[F.col(f"`{c}`") for c in kept])
    schema = source.drop(value).schema.add("simhash", LongType())
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(0)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], codes], names=names)

    return source.mapInArrow(run, schema)


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the trees of a[i] and b[i] together; all nodes keep pointing at their root."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def trie_links(codes: np.ndarray, split: int, depth: int, distance: int) -> np.ndarray:
    """For each of the sorted distinct ``codes`` the place of its group's first code.

    Codes before ``split`` lie below one trie node at ``depth``, the rest below
    another (``split`` 0: all below one).  Pairs of nodes go down together, one
    bit at a time, adding up where the bits differ; pairs over ``distance`` end.
    """
    parent = np.arange(len(codes))
    ones: dict[int, np.ndarray] = {}
    n = len(codes)
    start = np.array([[0, split or n, split, n]])
    apart = np.bitwise_count((codes[0] ^ codes[-1]) >> np.uint64(64 - depth)) if n else 0
    todo = [(depth, start, np.array([apart], dtype=np.int64))]
    while todo:
        level, nodes, differ = todo.pop()
        if len(nodes) > FRONTIER:
            half = len(nodes) // 2
            todo += [(level, nodes[:half], differ[:half]), (level, nodes[half:], differ[half:])]
            continue
        a, a_end, b, b_end = nodes.T
        single = (a_end - a) * (b_end - b) == 1
        x, y = a[single], b[single]
        near = np.bitwise_count(codes[x] ^ codes[y]) <= distance
        _union(parent, x[near], y[near])
        if single.all():
            continue
        a, a_end, b, b_end = nodes[~single].T
        differ = differ[~single]
        if level not in ones:
            bit = (codes >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        up_to = ones[level]
        a_mid, b_mid = a_end - (up_to[a_end] - up_to[a]), b_end - (up_to[b_end] - up_to[b])
        other = a != b  # a node paired with itself has its mixed children once
        budget = differ < distance
        nodes = np.concatenate([np.stack(x, axis=1) for x in (
            (a, a_mid, b, b_mid), (a_mid, a_end, b_mid, b_end),
            (a[budget], a_mid[budget], b_mid[budget], b_end[budget]),
            (a_mid[budget & other], a_end[budget & other], b[budget & other], b_mid[budget & other]))])
        differ = np.concatenate([differ, differ, differ[budget] + 1, differ[budget & other] + 1])
        full = (nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3])
        if full.any():
            todo.append((level + 1, nodes[full], differ[full]))
    return parent


def near_links(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``simhash`` values within ``distance`` bits.

    ``codes`` has one column of distinct values.  Spark joins the upper levels
    of the trie with itself: every value goes to the pairs of upper nodes, its
    own among them, that differ in at most ``distance`` bits.  A task returns a
    spanning forest of what it finds, never more links than it has values.
    """
    top = max(TOP_BITS, codes.count().bit_length() - TASK_BITS)
    masks = [sum(1 << i for i in bits) for n in range(distance + 1) for bits in combinations(range(top), n)]
    node = F.shiftrightunsigned("simhash", 64 - top)
    pairs = (codes.withColumn("node", node)
             .withColumn("other", F.explode(F.array(*[F.col("node").bitwiseXOR(F.lit(m)) for m in masks])))
             .select("simhash", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high")))

    def join(pair: tuple, table: pa.Table) -> pa.Table:
        low, high = (x.as_py() for x in pair)
        values = np.sort(table["simhash"].to_numpy().view(np.uint64))
        split = int(np.searchsorted(values, np.uint64(high << (64 - top)))) if high > low else 0
        if high > low and split in (0, len(values)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        first = trie_links(values, split, top, distance)
        linked = first != np.arange(len(values))
        signed = values.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[first[linked]]})

    return pairs.groupBy("low", "high").applyInArrow(join, "a long, b long")


def _groups(codes: DataFrame, id_col: str, distance: int) -> DataFrame:
    """Per distinct ``simhash``: ``component_id``, the least id of its group, and its ``root``."""
    distinct = materialize(codes.groupBy("simhash").agg(F.min(F.col(id_col)).alias("least_id")))
    roots = components(near_links(distinct.select("simhash"), distance))
    joined = (distinct.join(roots, distinct.simhash == roots.node, "left")
              .select("simhash", "least_id", F.coalesce("root", "simhash").alias("root")))
    return materialize(joined.join(joined.groupBy("root").agg(F.min("least_id").alias("component_id")), "root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``simhash`` and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``distance`` bits;
    a group is all that links reach.  ``component_id`` is its least id, null
    only where no row of the group has an id.  Null and empty texts have
    fingerprint 0 and are linked like others; other columns are ignored.
    """
    codes = materialize(fingerprints(docs, shingle, text_col, keep=[id_col]))
    groups = _groups(codes, id_col, distance).select("simhash", "component_id")
    return codes.join(groups, "simhash").select(id_col, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per group of near duplicates, with all columns: that of the least id.

    If several rows of the group share that id, one of them stays.
    """
    codes = materialize(fingerprints(docs, shingle, text_col, keep=[id_col]))
    groups = _groups(codes, id_col, distance)
    # The least id may come with several fingerprints of its group: take the first of them.
    keep = (groups.filter(F.col("least_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("simhash").alias("code"), F.first("component_id").alias("id")))
    own = free_name(docs, "own_simhash")  # where the documents bring a column of that name
    rows = fingerprints(docs.withColumnRenamed("simhash", own), shingle, text_col)
    kept = rows.join(keep, (rows.simhash == keep.code) & rows[id_col].eqNullSafe(keep.id), "left_semi")
    return kept.dropDuplicates(["simhash"]).select(
        *[F.col(own).alias(c) if c == "simhash" else F.col(f"`{c}`") for c in docs.columns])

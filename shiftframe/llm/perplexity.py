"""Document quality by the perplexity of a Kneser-Ney bigram model of trusted text.

The model is interpolated and modified (three discounts), and knows every word
of the trusted text.  Its counts are tables keyed by 64-bit codes of words and
bigrams, and are never gathered.  A text's cost is a sum: each of its words
costs what it does after an unusual neighbour, and each bigram known from
trusted text gives a part of that back.  So one table of weights serves words
and bigrams, and documents meet it in a merge by the first 52 bits of the codes:
a task turns a block of documents into lists of distinct codes with the
documents that have them.  Codes, documents and weights travel compressed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftframe.session import ensure_checkpoint_dir, materialize

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: The last bits of a code make room for a document's place in its block.
PLACE_BITS = 12
#: Codes of words that a task remembers, tokens and documents of a block, weights packed together, and sums that a task
#: holds back: memory only.
HELD_WORDS, BLOCK_TOKENS, BLOCK_DOCS, PACKED_WEIGHTS, HELD_SUMS = 400_000, 1_000_000, 1 << PLACE_BITS, 1_000_000, 4_000_000
#: Weights are dealt out by the first bits of their codes, about so many together, in 2**6 buckets at least.
BUCKET_WEIGHTS, LEAST_BITS = 2_000_000, 6
#: The code of a text's edges, and what tells the code of a bigram from that of a word.
EDGE, PAIR = 0, 0x1E3779B97F4A7C15
#: Up to this many trusted ids, some 100 MB, go to the documents.
BROADCAST_IDS = 4_000_000
#: Every fifth trusted document is kept from training and used for the thresholds.
HELD_OUT = 5
#: Shares of a held-out language's documents below the threshold, and the factor above it.
QUANTILE, SLACK = 0.99, 1.25
#: A short text's score leans on its language's median as if it had so many tokens more.
LEAN = 20
#: Languages with fewer held-out documents take the threshold of all.
LEAST_HELD_OUT = 20


class Codes(dict):
    """Word to 64-bit code, the same in every task."""

    def __missing__(self, word: str) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        code = self[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")
        return code

    def of(self, text: str | None) -> np.ndarray:
        """The codes of a text's words between two edges; none for a text without words."""
        tokens = TOKEN.findall(text or "")
        if not tokens:
            return np.empty(0, np.uint64)
        return np.array([EDGE, *[self[t] for t in tokens], EDGE], np.uint64)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The codes of bigrams; ``_pair`` is the same for columns."""
    return (first << np.uint64(21)) ^ (first >> np.uint64(43)) ^ second ^ np.uint64(PAIR)


def _pair(first: Column, second: Column) -> Column:
    return (F.shiftleft(first, 21).bitwiseXOR(F.shiftrightunsigned(first, 43)).bitwiseXOR(second)
            .bitwiseXOR(F.lit(PAIR).cast("long")))


def _discounts(count_of_counts: dict[int, int]) -> list[float]:
    """Discounts for counts 0, 1, 2 and from 3 on, by the numbers of n-grams seen 1 to 4 times."""
    n = [max(1, count_of_counts.get(i, 0)) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]


def _discount(n: Column, discounts: list[float]) -> Column:
    return F.when(n == 1, discounts[1]).when(n == 2, discounts[2]).otherwise(discounts[3])


def _bigram_counts(texts: DataFrame) -> DataFrame:
    """How often each bigram is in ``texts``: codes ``a`` and ``b`` of its words, and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            for at in range(0, len(batch), 2000):
                found = [codes.of(t.as_py()) for t in batch["text"].slice(at, 2000)]
                first = np.concatenate([x[:-1] for x in found])
                second = np.concatenate([x[1:] for x in found])
                _, where, n = np.unique(_pairs(first, second), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"a": first[where].view(np.int64), "b": second[where].view(np.int64), "n": n})

    return texts.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _weights(trusted: DataFrame) -> tuple[DataFrame, float, int]:
    """The model: ``code`` and ``weight`` of words and bigrams, the cost of an unknown word, and the number of weights.

    A known word's weight is its cost beyond that of an unknown word.
    """
    spark = trusted.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/bigrams-{uuid.uuid4().hex}"
    _bigram_counts(trusted).sortWithinPartitions("a", "b").write.parquet(path)  # sorted codes take less space
    counts = spark.read.parquet(path)
    times = {r.n: r.k for r in counts.groupBy(F.least("n", F.lit(5)).alias("n")).agg(F.count(F.lit(1)).alias("k")).collect()}
    off = _discounts(times)
    firsts = counts.groupBy("a").agg(F.sum("n").alias("seen"), F.sum(_discount(F.col("n"), off)).alias("spare"))
    # Every word has a neighbour on either side, if only the edge.
    words = materialize(firsts.join(counts.groupBy(F.col("b").alias("a")).agg(F.count(F.lit(1)).alias("after")), "a"))
    after = {r.n: r for r in words.groupBy(F.least("after", F.lit(5)).alias("n"))
             .agg(F.count(F.lit(1)).alias("k"), F.sum("after").alias("all")).collect()}
    off_after = _discounts({n: r.k for n, r in after.items()})
    total, size = max(1, sum(r["all"] for r in after.values())), 1 + sum(r.k for r in after.values())
    # The share of words by what they follow, mixed with the even distribution.
    even = (sum(r.k * off_after[min(n, 3)] for n, r in after.items()) / total if after else 1.0) / size
    words = words.withColumn("lower", (F.col("after") - _discount(F.col("after"), off_after)) / total + even)
    share = (F.col("n") - _discount(F.col("n"), off)) / F.col("spare")
    known = (counts.join(words.select("a", "spare"), "a")
             .select("b", _pair(F.col("a"), F.col("b")).alias("code"), share.alias("share"))
             .join(words.select(F.col("a").alias("b"), "lower"), "b")
             .select("code", (-F.log1p(F.col("share") / F.col("lower"))).alias("weight")))
    alone = words.select(F.col("a").alias("code"), (
        F.log(F.col("seen") / F.col("spare")) - F.log(F.col("lower") / even)).alias("weight"))
    return known.unionAll(alone), -float(np.log(even)), sum(times.values()) + size


def _squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; those of one rank lie together, as they are alike."""
    planes = [np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes() for x in arrays]
    return np.array([len(x) for x in arrays], "<u4").tobytes() + pa.compress(b"".join(planes), "zstd", asbytes=True)


def _expand(part: pa.BinaryScalar, *kinds: str) -> list[np.ndarray]:
    """The arrays that ``_squeeze`` got, by their types."""
    packed, types = part.as_buffer(), [np.dtype(k) for k in kinds]
    sizes = [int(n) * t.itemsize for n, t in zip(np.frombuffer(packed[:4 * len(types)], "<u4"), types)]
    data = np.frombuffer(pa.decompress(packed[4 * len(types):], sum(sizes), "zstd"), np.uint8)
    return [np.ascontiguousarray(x.reshape(t.itemsize, -1).T).view(t).ravel()
            for x, t in zip(np.split(data, np.cumsum(sizes)[:-1]), types)]


def _steps(codes: np.ndarray) -> np.ndarray:
    """Sorted codes as differences, which are small; ``cumsum`` gives them back."""
    return np.diff(codes, prepend=np.uint64(0))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _dealt(weights: DataFrame, bits: int) -> DataFrame:
    """Rows (bucket, kind, block, part) of kind 0: codes of a bucket with their weights."""
    def pack(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        codes = table["code"].to_numpy().view(np.uint64) >> np.uint64(PLACE_BITS)
        order = np.argsort(codes)
        codes, weight = codes[order], table["weight"].to_numpy()[order].astype("<f4")
        buckets = codes >> np.uint64(64 - PLACE_BITS - bits)
        cuts = _starts(buckets)
        packed = [_squeeze(_steps(codes[i:j]), weight[i:j]) for i, j in zip(cuts, [*cuts[1:], len(codes)])]
        return pa.RecordBatch.from_pydict({
            "bucket": buckets[cuts].astype(np.int64), "kind": np.zeros(len(cuts), np.int32),
            "block": np.zeros(len(cuts), np.int64), "part": pa.array(packed, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            rows.append(batch)
            size += len(batch)
            if size >= PACKED_WEIGHTS:
                yield pack(rows)
                rows, size = [], 0
        if size:
            yield pack(rows)

    return weights.mapInArrow(run, "bucket long, kind int, block long, part binary")


def _blocks(docs: DataFrame, bits: int) -> DataFrame:
    """Rows (bucket, kind, block, part): which documents of a block have the codes of a bucket, and how often.

    A row of kind 1 holds the documents' other columns and token numbers.
    """
    def pack(key: int, rows: list[pa.RecordBatch], found: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([max(0, len(x) - 1) for x in found])
        table = pa.Table.from_batches(rows).append_column("n_tokens", pa.array(sizes, pa.int64()))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        first, second = np.concatenate([x[:-1] for x in found]), np.concatenate([x[1:] for x in found])
        both = np.concatenate([second, _pairs(first, second)])
        del first, second
        both &= ~np.uint64(BLOCK_DOCS - 1)
        both |= np.tile(np.repeat(np.arange(len(found), dtype=np.uint64), sizes), 2)
        both.sort()
        at = _starts(both) if len(both) else np.empty(0, np.int64)
        n, both = np.diff(at, append=len(both)), both[at]
        # A count over 255 is written as several.
        parts = (n + 254) // 255
        both, times = np.repeat(both, parts), np.full(parts.sum(), 255, np.uint8)
        times[np.cumsum(parts) - 1] = n - 255 * (parts - 1)
        places, codes = (both & np.uint64(BLOCK_DOCS - 1)).astype("<u2"), both >> np.uint64(PLACE_BITS)
        ends = np.append(_starts(codes) if len(codes) else np.empty(0, np.int64), len(codes))
        codes, lengths = codes[ends[:-1]], np.diff(ends).astype("<u4")
        buckets, cuts = np.unique(codes >> np.uint64(64 - PLACE_BITS - bits), return_index=True)
        packed = []
        for i, j in zip(cuts, [*cuts[1:], len(codes)]):
            there = slice(ends[i], ends[j])
            packed.append(_squeeze(_steps(codes[i:j]), lengths[i:j], places[there], times[there]))
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([key % 2 ** bits, *buckets.tolist()], pa.int64()),
            "kind": pa.array([1] + [2] * len(packed), pa.int32()), "block": np.full(len(packed) + 1, key),
            "part": pa.array([sink.getvalue().to_pybytes(), *packed], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same rows get the same key when a task runs again.
        task = TaskContext.get().partitionId()
        key, codes = (task << 32) + task, Codes()
        rows, found, size = [], [], 0
        for batch in batches:
            start = 0
            for at, text in enumerate(batch["text"]):
                found.append(codes.of(text.as_py()))
                size += len(found[-1])
                if size >= BLOCK_TOKENS or len(found) == BLOCK_DOCS:
                    yield pack(key, [*rows, batch.slice(start, at + 1 - start).drop_columns(["text"])], found)
                    key, rows, found, size, start = key + 1, [], [], 0, at + 1
            if start < len(batch):
                rows.append(batch.slice(start).drop_columns(["text"]))
        if found:
            yield pack(key, rows, found)

    return docs.mapInArrow(run, "bucket long, kind int, block long, part binary")


def perplexity(docs: DataFrame, trusted: DataFrame, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_tokens`` and ``log_perplexity``.

    ``trusted`` holds the texts to learn from, in a column ``text``.  A null or
    empty text has no tokens and a null score.  Without any trusted text, all
    words are equally likely.
    """
    weights, unknown, n_weights = _weights(trusted)
    bits = max(LEAST_BITS, (n_weights // BUCKET_WEIGHTS).bit_length())
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_tokens", "log_perplexity", text_col)]
    docs = docs.select(F.col(f"`{text_col}`").alias("text"), *[F.col(f"`{c}`") for c in kept])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of weights per document; a bucket's weights come before its documents."""
        held: dict[int, np.ndarray] = {}
        now, known, new = None, (np.empty(0, np.uint64), np.empty(0)), []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array(held, pa.int64()), "about": pa.array(
                [None] * len(held), pa.binary()), "sums": pa.array([np.trim_zeros(x, "b").astype("<f4").tobytes() for x in held.values()], pa.binary())})

        for batch in batches:
            bucket, kind = batch["bucket"].to_numpy(), batch["kind"].to_numpy()
            cuts = np.flatnonzero(np.diff(bucket * 4 + kind, prepend=-1))
            for i, j in zip(cuts, [*cuts[1:], len(batch)]):
                if bucket[i] != now:
                    now, known, new = bucket[i], (np.empty(0, np.uint64), np.empty(0)), []
                rows = batch.slice(i, j - i)
                if kind[i] == 0:
                    for part in rows["part"]:
                        steps, weight = _expand(part, "<u8", "<f4")
                        new.append((np.cumsum(steps), weight))
                    continue
                if kind[i] == 1:
                    yield pa.RecordBatch.from_pydict({"block": rows["block"], "about": rows["part"],
                                                      "sums": pa.nulls(len(rows), pa.binary())})
                    continue
                if new:
                    codes, weight = map(np.concatenate, zip(*new))
                    order = np.argsort(codes)
                    known, new = (codes[order], weight[order]), []
                for block, part in zip(rows["block"].to_pylist(), rows["part"]):
                    if not len(known[0]):
                        break
                    steps, lengths, places, times = _expand(part, "<u8", "<u4", "<u2", "u1")
                    codes = np.cumsum(steps)
                    at = np.minimum(np.searchsorted(known[0], codes), len(known[0]) - 1)
                    weight = np.where(known[0][at] == codes, known[1][at], 0)
                    sums = np.bincount(places, np.repeat(weight, lengths) * times, BLOCK_DOCS)
                    held[block] = held[block] + sums if block in held else sums
                    if len(held) * BLOCK_DOCS > HELD_SUMS:
                        yield out()
                        held.clear()
        if held:
            yield out()

    schema = docs.drop("text").schema.add("n_tokens", "long").add("log_perplexity", "double")

    def finish(table: pa.Table) -> pa.Table:
        sums = np.zeros(BLOCK_DOCS)
        for part in table["sums"]:
            if part.is_valid:
                found = np.frombuffer(part.as_buffer(), "<f4")
                sums[:len(found)] += found
        about = next(x for x in table["about"] if x.is_valid)
        rows = pa.ipc.open_stream(about.as_buffer()).read_all()
        n = rows["n_tokens"].to_numpy()
        score = pa.array(unknown + sums[:len(n)] / np.maximum(n, 1), mask=n == 0)
        return rows.append_column("log_perplexity", score)

    rows = _dealt(weights, bits).unionAll(_blocks(docs, bits))
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "kind")
            .mapInArrow(add_up, "block long, about binary, sums binary")
            .groupBy("block").applyInArrow(finish, schema))


def rate(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         lang_col: str = "lang") -> DataFrame:
    """Per row of ``docs``: id, language, ``text_hash``, ``n_tokens``, ``perplexity``, ``limit``, ``kept``.

    ``trusted_ids`` has one column: the ids of documents to learn from.  Every
    fifth of them, by a hash, is held out; the limit of a language is ``SLACK``
    times the perplexity that ``QUANTILE`` of its held-out documents stay below.
    Null is a language too.  Languages with few held-out documents take the
    limit of all, and without any held-out document everything is kept, as are
    texts without words.  Before it is compared, a short text's score is drawn
    to the median of its language, since few words say little.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    ids = trusted_ids.toDF("id").distinct()
    held_out = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(HELD_OUT)) == 0
    training = ids.filter(~held_out)
    if training.count() <= BROADCAST_IDS:  # else Spark shuffles the texts to the ids
        training = F.broadcast(training)
    trusted = docs.join(training, "id", "left_semi").select("text")
    scored = materialize(perplexity(docs.withColumn("text_hash", F.xxhash64("text")), trusted))

    known = scored.filter("n_tokens > 0").join(ids.filter(held_out), "id", "left_semi")

    def by_language(rows: DataFrame, share: float, column: str, name: str) -> DataFrame:
        """``rows`` with a quantile of their language's held-out documents, or of all where these are few."""
        quantile = F.percentile_approx(column, share, 10_000)
        held = known if column in known.columns else by_score
        of_all = held.agg(quantile).first()[0]
        own = held.groupBy(F.col("lang").alias("of")).agg(quantile.alias(name), F.count(F.lit(1)).alias("held"))
        own = own.filter(F.col("held") >= LEAST_HELD_OUT).drop("held")
        return (rows.join(own, rows.lang.eqNullSafe(own.of), "left").drop("of")
                .withColumn(name, F.coalesce(name, F.lit(of_all).cast("double"))))

    def leaning(rows: DataFrame) -> DataFrame:
        return by_language(rows, 0.5, "log_perplexity", "median").withColumn(
            "score", (F.col("log_perplexity") * F.col("n_tokens") + F.col("median") * LEAN)
            / (F.col("n_tokens") + LEAN))

    by_score = leaning(known)
    rated = by_language(leaning(scored), QUANTILE, "score", "top").withColumn("limit", F.exp("top") * SLACK)
    return rated.select(
        F.col("id").alias(id_col), F.col("lang").alias(lang_col), "text_hash", "n_tokens",
        F.exp("log_perplexity").alias("perplexity"), "limit",
        F.coalesce(F.exp("score") <= F.col("limit"), F.lit(True)).alias("kept"))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``rate`` keeps, with all their columns."""
    bad = rate(docs, trusted_ids, id_col, text_col, lang_col).filter("not kept")
    bad = bad.select(F.col(id_col).alias("bad_id"), F.col("text_hash").alias("bad_hash"))
    return docs.join(bad, docs[id_col].eqNullSafe(bad.bad_id)
                     & (F.xxhash64(docs[text_col]) == bad.bad_hash), "left_anti")

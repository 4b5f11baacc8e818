"""Stages of the corpus pipeline: ``(spark, docs, tables_dir)`` in, a DataFrame out.

All stages but the last return the columns they got, whatever other columns these
are.  Null texts count as empty, and tables without rows give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftframe.llm import bpe, exact_dedup, mixing, perplexity, queries, simhash
from shiftframe.llm.text import free_name, word_count
from shiftframe.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is usual for their language."""
    return perplexity.keep_good(docs, queries.trusted_documents(spark, tables_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with one text, the one with the largest id stays."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents whose fingerprints differ in 3 bits at most, the one with the least id stays."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them, up to three times.

    Equal rows are taken together: as often as the mix takes all of them.
    """
    same, copies, copy = (free_name(docs, name) for name in ("same", "copies", "copy"))
    row = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).cast("string"))
    rows = materialize(docs.select("doc_id", "source", row.alias(same), word_count(F.col("text")).alias("size")))
    _, targets = queries.source_targets(rows)
    mixed = mixing.mix(rows.withColumn("sources", F.array("source")), targets)
    taken = mixed.groupBy(same).agg(F.sum("copies").cast("int").alias(copies)).filter(F.col(copies) > 0)
    return (docs.withColumn(same, row).dropDuplicates([same]).join(taken, same)
            .select(*[F.col(f"`{c}`") for c in docs.columns],
                    F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)).drop(copy))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = bpe.encode_and_decode(docs, queries.tokenizer_file(queries.RANKS))
    whole = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "tokens", "n_tokens", whole.alias("round_trip"))

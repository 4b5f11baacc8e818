"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftframe.llm import (bpe, exact_dedup, language, line_quality, mixing, passages, perplexity, sharding, simhash, token_files,
                            url_rules, whitening)
from shiftframe.llm.text import read_documents, word_count
from shiftframe.session import ensure_checkpoint_dir, materialize

SHARDS = 16
RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER, END_OF_DOCUMENT = "word_bpe_49k.json", 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode the ids again; digests of both per document."""
    coded = bpe.encode_and_decode(read_documents(spark, tables_dir), tokenizer_file(RANKS, tokenizer_dir),
                                  keep=["doc_id"])
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat a text, and which row of each group stays."""
    return exact_dedup.mark_duplicates(read_documents(spark, tables_dir))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents out to 16 contiguous shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.balanced_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups that near copies form."""
    found = simhash.near_duplicates(read_documents(spark, tables_dir), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people marked as good and not toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of all documents under a model of the trusted ones, and which are kept."""
    rated = perplexity.rate(read_documents(spark, tables_dir), trusted_documents(spark, tables_dir))
    return rated.drop("text_hash")


def source_targets(rows: DataFrame) -> tuple[dict, dict]:
    """Sizes and targets of the sources in ``rows`` (source, size), weighing 5, 2 and 1 in turn."""
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    return sizes, mixing.share_out(sizes, mixing.weigh_in_turn(sizes), most=3)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    rows = materialize(read_documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes, targets = source_targets(rows)
    about = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                  "of string, source_size long, target double")
    mixed = mixing.mix(rows.withColumn("sources", F.array("source")), targets)
    return (mixed.join(F.broadcast(about), mixed.source.eqNullSafe(about.of))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def judge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line measures of all documents, and which pass; a document's host is its source."""
    return line_quality.judge(read_documents(spark, tables_dir))


def write_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: where each document's ids lie.

    The files go to ``folder``, by default a new one in the shared checkpoint folder.
    """
    folder = folder or f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write(read_documents(spark, tables_dir), folder, tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
                      END_OF_DOCUMENT)
    return token_files.read(spark, folder).select(
        F.col("document").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def remove_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 35 words and more that occur elsewhere."""
    return passages.remove_repeated(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them.

    A hash of the id holds the other quarter out, to measure accuracy on.
    """
    docs = read_documents(spark, tables_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.train(docs.filter("NOT held_out"))
    return language.predict(docs, model, keep=["doc_id", "held_out"])


#: Places on the web that are let in or kept out: host, path, action.
URL_RULES = """VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                      ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, action)"""


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule decides on each page's address, and how; pages without a rule are let in."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return url_rules.judge(pages, spark.sql(f"SELECT * FROM {URL_RULES}"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight main axes, each scaled to variance 1."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return (whitening.whiten(vectors, components=8, scale=1024, offset=100_000)
            .withColumn("deviation", F.col("deviation").try_cast("long")))

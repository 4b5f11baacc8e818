"""Exact de-duplication of texts that stays even when one text fills a third of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftframe.llm.text import ascii_lower
from shiftframe.session import materialize

#: Parts into which the copies of one text are dealt before they are combined.
SALTS = 16


def _normalised(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = docs.select(F.col(id_col).alias("id"),
                       ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    return text.select("id", "text", F.sha2("text", 256).alias("digest"))


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` and ``group_size``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Copies are combined three times, always by the whole text next
    to its digest: within each task (Spark's partial aggregation), within one
    of ``salts`` parts of the group, and then over the parts.  No task sees
    more than one row per task or part of a group.

    ``keep_id`` is the largest id; null ids count in ``group_size`` but lose
    against any other id.  Two different texts with one SHA-256 digest raise an
    error rather than being merged.
    """
    rows = _normalised(docs, id_col, text_col)
    parts = (rows.groupBy("digest", "text", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
             .agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n")))
    groups = (parts.groupBy("digest", "text")
              .agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size")))
    by_digest = groups.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("texts"))
    return by_digest.select(
        "digest", "keep_id",
        F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share a SHA-256 digest")).cast("long"))
        .otherwise(F.col("group_size")).alias("group_size"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    salts: int = SALTS) -> DataFrame:
    """Per document: ``<id>``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Every row of ``docs`` gets a row, also null and repeated ids.  A row is
    kept when its id is the group's ``keep_id``; rows that repeat one id and
    text are the same document and share its fate.  Other columns are ignored,
    an empty table gives an empty result.
    """
    # Written out, the groups meet the documents in a plain join, whose oversized
    # partitions Spark splits at run time.
    groups = materialize(text_groups(docs, id_col, text_col, salts))
    rows = _normalised(docs, id_col, text_col).select("id", "digest")
    return rows.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one row per distinct text.

    The row with the largest id stays.  If that id and text occur in several
    rows, one of them stays.
    """
    names = docs.columns
    groups = materialize(text_groups(docs, id_col, text_col, salts))

    def key(digest: Column, row_id: str) -> Column:
        """Text and id as one value, by which the texts are shuffled once."""
        return F.concat_ws(":", digest, F.col(row_id).cast("string")).alias("key")

    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), key(digest, id_col))
    kept = rows.join(groups.select(key(F.col("digest"), "keep_id")), "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")

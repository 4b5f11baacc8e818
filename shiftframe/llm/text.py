"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space is the space and the ASCII controls 9 to 13; everything else is part of a word.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
#: Letters outside ASCII that ``lower`` might change; some are newer than the pattern's tables.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}\p{Cn}&&[^\x00-\x7F]]"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` is much faster than ``translate``, and equals it where a text has
    no capitals outside ASCII.
    """
    return (F.when(text.rlike(OTHER_CAPITALS), F.translate(text, ascii_uppercase, ascii_lowercase))
            .otherwise(F.lower(text)))


def word_count(text: Column) -> Column:
    """Words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while a column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

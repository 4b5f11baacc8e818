"""Quality rules on words and lines, with lines that many documents of a host share taken out.

All of it runs as Spark SQL expressions.  A first pass over the texts finds the
lines that many have, as rows of hashes; a second one measures the texts and
looks at the lines of those that have any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftframe.llm.text import SPACE, WORD
from shiftframe.session import materialize

#: A line is boilerplate if more than so many distinct texts of a host have it, however large the host is.
MOST_TEXTS = 6
#: The texts with one line are dealt out in so many parts, as a hot host's line can be in millions.
SALTS = 8
#: Up to so many lines of texts, some 100 MB, go to the documents.
BROADCAST_LINES = 2_000_000
#: A document is depleted if less than this share of its words is left without boilerplate.
LEAST_LEFT = 0.5


def _repeated_words(windows: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more.

    ``windows`` has (hash, position) of each window in the order of hashes, so
    equal windows are neighbours.
    """
    def is_repeated(window: Column, i: Column) -> Column:
        return ((window["hash"] == F.get(windows, i - 1)["hash"])
                | (window["hash"] == F.get(windows, i + 1)["hash"]))

    places = F.sort_array(F.transform(
        F.filter(windows, lambda w, i: F.coalesce(is_repeated(w, i), F.lit(False))), lambda w: w["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        places, start, lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
        lambda done: done["n"].cast("long"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, host, text, and word and line measures.

    Windows are compared by 64-bit hashes of their words.  A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    rows = rows.select(
        "id", "host", "text", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("full_lines"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    rows = rows.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
    codes = F.col("codes")
    windows = F.transform(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 2, F.lit(0))), lambda code, i: F.struct(
        F.xxhash64(code, F.get(codes, i + 1), F.get(codes, i + 2)).alias("hash"), i.alias("at")))
    rows = rows.withColumn("windows", F.sort_array(windows))
    return rows.select(
        "id", "host", "text", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"))


def _line_code(host: Column, line: Column) -> Column:
    """Equal for lines of one host that differ in case, digits and marks only; lines without letters must be the same."""
    letters = F.trim(F.regexp_replace(F.lower(line), r"[\P{L}]+", " "))
    return F.xxhash64(host, F.when(letters != "", letters).otherwise(F.btrim(line, F.lit(" \t\n\v\f\r"))))


def boilerplate(docs: DataFrame, most_texts: int = MOST_TEXTS, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The texts with boilerplate lines: ``code``, a hash of host and text, and ``shared``, their such lines' hashes.

    Copies of one text count once, so that a text doesn't become boilerplate by
    being copied.
    """
    host, text = F.col(host_col), F.col(text_col)
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    lines = materialize(docs.select(F.xxhash64(host, text).alias("code"), F.explode(F.array_distinct(
        F.transform(full, lambda line: _line_code(host, line)))).alias("line")).distinct())
    frequent = (lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most_texts)
                .select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = lines.withColumn("salt", F.pmod("code", F.lit(SALTS)).cast("int"))
    return salted.join(frequent, ["line", "salt"]).groupBy("code").agg(F.collect_list("line").alias("shared"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, measures, ``base_failed``, ``n_shared_words``, ``kept_text`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than
    half of them lie in repeated 3-word windows.  Others are rejected if less
    than half of their words are left once boilerplate lines are taken out;
    ``kept_text`` is the text without these lines.  Lines are compared without
    case, digits and marks; null hosts are one host.
    """
    shared = materialize(boilerplate(docs, text_col=text_col, host_col=host_col))
    if (shared.agg(F.sum(F.size("shared"))).first()[0] or 0) <= BROADCAST_LINES:  # else Spark shuffles the texts to them
        shared = F.broadcast(shared)
    rows = measure(docs, id_col, text_col, host_col).withColumn("code", F.xxhash64("host", "text")).join(shared, "code", "left")
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(
        line.alias("line"), F.array_contains("shared", _line_code(F.col("host"), line)).alias("gone")))
    rows = rows.withColumn("lines", F.when(F.col("shared").isNotNull(), lines))
    lost = F.aggregate(F.filter("lines", lambda x: x["gone"]), F.lit(0).cast("long"),
                       lambda n, x: n + F.regexp_count(x["line"], F.lit(WORD)))
    stays = F.array_join(F.transform(F.filter("lines", lambda x: ~x["gone"]), lambda x: x["line"]), "\n")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.coalesce(lost, F.lit(0)).alias("n_shared_words"),
        F.coalesce(stays, "text").alias("kept_text")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_shared_words") >= LEAST_LEFT * F.col("n_words")))

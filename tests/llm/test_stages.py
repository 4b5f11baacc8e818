"""Pipeline stages on odd documents with columns named like their own, and the language model's sums."""

import itertools

import numpy as np

from pyspark.sql import functions as F

from shiftframe.llm import language, stages

CLASHING = ["_value", "value", "simhash", "same", "copies", "copy", "size", "place", "code"]


def test_stages_keep_other_columns_and_take_odd_and_no_texts(spark, odd_docs, no_docs):
    docs, none = (d.select("doc_id", "text", "lang", "source", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
                  for d in (odd_docs, no_docs))
    given = {tuple(r) for r in docs.collect()}
    for stage in (stages.drop_exact_copies, stages.drop_near_copies, stages.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        rows = [tuple(r) for r in found.collect()]
        assert rows and set(rows) <= given
        assert stage(spark, none, "").collect() == []


def test_texts_without_letters_have_no_language(spark):
    model = language.Chain({"xx": ["aa bb cc dd"] * 5, "yy": ["mm nn oo pp"] * 5})
    texts = ["½ ²", "①", "Ⅳ 12", "_ -", "", None, "aa bb", "①nn oo"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    assert [r.lang_pred for r in language.predict(docs, model).orderBy("doc_id").collect()] == ["und"] * 6 + ["xx", "yy"]


def test_word_labels_equal_the_sum_over_all_label_sequences():
    rng = np.random.default_rng(4)
    model = language.Chain({})
    model.labels, model.moves = ["a", "b", "c"], rng.normal(size=(3, 3))
    sizes = np.array([1, 5, 3, 4])
    local = np.exp(rng.normal(size=(sizes.sum(), 3)))
    found, start = model.word_labels(local, sizes), 0
    for n in sizes:
        part, sums = local[start:start + n], np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=int(n)):
            weight = np.prod(part[range(n), labels]) * np.exp(sum(model.moves[a, b] for a, b in zip(labels, labels[1:])))
            sums[range(n), labels] += weight
        assert np.allclose(found[start:start + n], sums / sums.sum(axis=1, keepdims=True))
        start += n

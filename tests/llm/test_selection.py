"""Quality rules, the perplexity classifier, languages, mixing and sharding."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftframe.llm import language, line_quality, mixing, perplexity, sharding
from shiftframe.llm.text import ascii_lower

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_only_ascii_capitals_are_lowered(spark):
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x11000), *range(0x1D400, 0x1E950)]))
    texts = [every[i:i + 1] + "Az" for i in range(len(every))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ascii_lower(F.col("t")).alias("low"))
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert [r.t for r in rows.collect() if r.low != r.t.translate(low)] == []


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_word_and_line_measures(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    found = line_quality.judge(odd_docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(texts[r.doc_id])
    assert line_quality.judge(no_docs).count() == 0


def test_documents_of_boilerplate_are_rejected(spark):
    rng = random.Random(2)

    def fresh(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(n))

    notice = fresh(60)
    rows = [(i, f"{notice.upper()} {i}\n{fresh(10)}", "h") for i in range(40)]  # case and digits don't matter
    rows += [(i, f"{notice}\n{fresh(100)}", "h") for i in range(40, 60)] + [(i, fresh(60), None) for i in range(60, 90)]
    copied = fresh(80)
    rows += [(i, copied, "h") for i in range(90, 190)]  # copies of one text don't make it boilerplate
    kept = {r.doc_id: r.kept for r in line_quality.judge(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i >= 40 for i in range(190)}


def fresh_words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(n))


def judged(spark, rows):
    return {r.doc_id: r for r in line_quality.judge(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}


def test_boilerplate_is_found_in_hosts_of_any_size(spark):
    rng = random.Random(12)
    notice = fresh_words(rng, 60)
    rows = [(i, f"{notice}\n{fresh_words(rng, 10)}", "large" if i < 30 else "small") for i in range(40)]
    rows += [(i, fresh_words(rng, 60), "large") for i in range(40, 2040)]
    rows += [(i, f"{notice}\n{fresh_words(rng, 10)}", "few") for i in range(2040, 2046)]
    assert {i for i, r in judged(spark, rows).items() if not r.kept} == set(range(40))


def test_boilerplate_is_taken_out_of_texts(spark):
    rng = random.Random(13)
    notice, own = fresh_words(rng, 20), [fresh_words(rng, 60) for _ in range(30)]
    rows = [(i, f"{x}\n\n{notice}\n{x[:9]} end\n", "h") for i, x in enumerate(own)] + [(30, None, "h"), (31, f"{notice}\n", None)]
    found = judged(spark, rows)
    assert [found[i].kept_text for i in range(32)] == [f"{x}\n\n{x[:9]} end\n" for x in own] + [None, f"{notice}\n"]
    assert all(found[i].kept and found[i].n_shared_words == 20 for i in range(30))


def test_lines_without_letters_differ(spark):
    rng = random.Random(14)
    rows = [(i, "\n".join(" ".join(str(rng.randrange(10**6)) for _ in range(10)) for _ in range(8)), "h") for i in range(40)]
    rule = " ".join(["---"] * 30)
    rows += [(i, f"{fresh_words(rng, 50)}\n{rule}{' ' * (i % 2)}", "h") for i in range(40, 80)]
    notice = fresh_words(rng, 20)
    rows += [(i, f"{fresh_words(rng, 50)}\n{notice}{'.' if i == 80 else ''}", "g") for i in range(80, 87)]
    found = judged(spark, rows)
    assert [found[i].n_shared_words for i in range(87)] == [0] * 40 + [30] * 40 + [20] * 7
    assert all(r.kept for r in found.values())


def prose(rng, words, n):
    return " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))


def test_unusual_text_is_rejected_and_clean_text_stays(spark, odd_docs, no_docs):
    rng = random.Random(4)
    words = {x: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(300)]
             for x, letters in (("xx", "abcde"), ("yy", "vwxyz"))}
    rows = [(i, prose(rng, words["xx" if i % 2 else "yy"], rng.randint(5, 200)), "xx" if i % 2 else "yy") for i in range(600)]
    # Made up for the test: shouted words between marks.
    junk = [(i, " ".join(f"{w.upper()}!!%" for w in rng.sample(words["xx"], 80)), "xx") for i in range(600, 620)]
    docs = spark.createDataFrame(rows + junk + [(620, None, None), (621, "", "xx")], "doc_id long, text string, lang string")
    good = docs.filter("doc_id < 400").select("doc_id")
    found = {r.doc_id: r for r in perplexity.rate(docs, good).collect()}
    assert len(found) == 622 and found[620].perplexity is None
    assert {i for i, r in found.items() if not r.kept} == set(range(600, 620))
    kept = perplexity.keep_good(docs, good)
    assert kept.columns == docs.columns and kept.count() == 602
    # Nothing to learn from: everything stays.
    assert perplexity.keep_good(odd_docs, no_docs.select("doc_id")).count() == odd_docs.count()
    assert perplexity.rate(no_docs, no_docs.select("doc_id")).count() == 0


def test_text_well_above_the_quantile_is_rejected(spark):
    rng = random.Random(15)
    words = ["".join(rng.choice("abcde") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    rows = [(i, prose(rng, words, 300), "xx") for i in range(400)]
    for i in range(60):  # more and more unknown words
        text = prose(rng, words, 300).split()
        for at in rng.sample(range(300), i):
            text[at] = "".join(rng.choice("vwxyz") for _ in range(8))
        rows.append((400 + i, " ".join(text), "xx"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = perplexity.rate(docs, docs.filter("doc_id < 400").select("doc_id")).collect()
    top = max(r.perplexity for r in found if r.doc_id < 400)
    above = [r.kept for r in found if 1.4 * top < r.perplexity < 1.8 * top]
    assert above and not any(above)


def test_perplexity_knows_every_trusted_word(spark):
    rng = random.Random(5)
    often = ["".join(rng.sample("abcdefghijklmnop", 8)) for _ in range(4500)]
    rare, unseen = (["".join(rng.sample("qrstuvwxyz", n)) for _ in range(200)] for n in (8, 9))
    texts = [" ".join(rng.sample(often, 900)) for _ in range(30)] + [" ".join(rare)] * 2
    asked = [" ".join(rare), " ".join(unseen), " ".join(rare[:1] * 300), texts[0], "x"]
    trusted = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r.log_perplexity for r in perplexity.perplexity(docs, trusted).collect()}

    # The same model, computed plainly.
    def bigrams(text):
        words = [None, *text.split(), None]
        return list(zip(words, words[1:]))

    counts = Counter(x for t in texts for x in bigrams(t))
    off = perplexity._discounts(Counter(min(n, 5) for n in counts.values()))
    seen, spare, after = Counter(), Counter(), Counter()
    for (a, b), n in counts.items():
        seen[a] += n
        spare[a] += off[min(n, 3)]
        after[b] += 1
    off_after = perplexity._discounts(Counter(min(n, 5) for n in after.values()))
    even = sum(off_after[min(n, 3)] for n in after.values()) / len(counts) / (len(after) + 1)

    def cost(a, b):
        lower = (after[b] - off_after[min(after[b], 3)]) / len(counts) + even
        n = counts[a, b]
        return -np.log((n - off[min(n, 3)] + spare[a] * lower) / seen[a] if seen[a] else lower)

    for i, text in enumerate(asked):
        assert found[i] == pytest.approx(np.mean([cost(*x) for x in bigrams(text)]), abs=1e-4)
    assert found[0] + 3 < found[2] and found[0] + 3 < found[1]


def test_words_and_bigrams_travel_in_few_bytes(spark):
    rng = random.Random(8)
    words = ["".join(rng.sample("abcdefghijklmnop", 6)) for _ in range(3000)]
    texts = [[rng.choice(words) for _ in range(300)] for _ in range(200)]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string").coalesce(1)
    parts = perplexity._blocks(docs, 6).filter("kind = 2")
    entries = sum(len({*t}) + len({*zip(t, t[1:])}) for t in texts)
    assert parts.agg(F.sum(F.octet_length("part"))).first()[0] < 6 * entries


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    letters = {"xx": "aeioubdg", "yy": "aeiouklp", "zz": "aeioumnr"}
    words = {x: ["".join(rng.choice(y) for _ in range(rng.randint(2, 7))) for _ in range(400)] for x, y in letters.items()}
    rows = [(i, prose(rng, words[x], rng.randint(3, 60)), x) for i, x in enumerate(rng.choices(list(words), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 400"))
    found = language.predict(docs.filter("doc_id >= 400"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    # A text that switches has words of both languages.
    mixed = [w for x in ("xx", "yy") for w in prose(rng, words[x], 20).split()]
    scores = model.scores(mixed)
    labels = model.word_labels(np.exp(scores), np.array([40])).argmax(axis=1)
    assert (labels[:20] == 0).mean() > 0.9 and (labels[20:] == 1).mean() > 0.9
    blank = {r.doc_id: r for r in language.predict(odd_docs, model).collect()}
    assert [(blank[i].lang_pred, blank[i].score) for i in (0, 1, 2, 3)] == [("und", 0.0)] * 4
    assert {r.lang_pred for r in language.predict(odd_docs, language.train(no_docs)).collect()} == {"und"}


def test_languages_are_learned_from_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "Chain", lambda samples: samples)
    rows = [("copied", "xx", 0)] * 1000 + [(f"text {i}", "xx", i + 1) for i in range(500)] + [("copied", "yy", 0)] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, place int").repartition(3)
    first = language.train(docs, order=F.col("place"))
    assert first == {"xx": ["copied", *(f"text {i}" for i in range(399))], "yy": ["copied"]}
    assert len(set(language.train(docs)["xx"])) == 400


def test_targets_stop_at_a_multiple_of_the_source():
    sizes = {"a": 100, "b": 1000, None: 1000}
    targets = mixing.share_out(sizes, mixing.weigh_in_turn(sizes), most=3)
    assert targets == {"a": 300.0, "b": pytest.approx(1200.0), None: pytest.approx(600.0)}
    assert mixing.share_out({}, {}, 3) == {}


def test_flow_moves_shared_documents_to_where_they_are_needed():
    # Documents of both sources must serve b, as a has others; only then is a second pass needed.
    sizes, sources = {"a": 50, "ab": 50}, {"a": ["a"], "ab": ["a", "b"]}
    assert mixing.route(sizes, sources, {"a": 50, "b": 50}, passes=3) == {"a": 50, "ab": 50}
    assert mixing.route(sizes, sources, {"a": 100, "b": 50}, passes=3) == {"a": 100, "ab": 50}
    assert mixing.route(sizes, sources, {"a": 0, "b": 500}, passes=3) == {"ab": 150}


def test_mix_comes_near_its_quotas_and_repeats_itself(spark, no_docs):
    rng = random.Random(8)
    rows = [(i, int(rng.lognormvariate(5, 1.3)), rng.choice([["a"], ["b"], ["a", "b"], [None], None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    quotas = {"a": 400_000, "b": 90_000, None: 60_000}
    found = mixing.mix(docs, quotas, seed=3).collect()
    assert len(found) == len(rows) and {r.copies for r in found} <= {0, 1, 2, 3}
    taken = Counter()
    for r in found:
        taken[tuple(r.sources or ())] += r.copies * r.size
    assert taken[()] == 0 and abs(taken[(None,)] - 60_000) < 100
    assert abs(taken[("a",)] + taken[("b",)] + taken[("a", "b")] - 490_000) < 300
    again = mixing.mix(docs.repartition(5), quotas, seed=3).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in found}
    none = no_docs.withColumn("sources", F.array("source"))
    assert mixing.mix(none, {}).count() == 0


def test_shards_are_contiguous_and_balanced(spark, no_docs):
    rng = random.Random(9)
    rows = [(rng.choice([None, *range(5000)]), rng.randint(1, 300)) for _ in range(4000)] + [(77, 5)] * 2000
    docs = spark.createDataFrame(rows, "doc_id long, size long").withColumn("shard", F.lit("other")).repartition(7)
    found = sharding.balanced_shards(docs, 16).collect()
    assert len(found) == len(rows)
    order = sorted(found, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in order]
    assert ids == sorted(ids)
    share = sum(r.size for r in found) / 16
    for shard in range(16):
        own = [r for r in order if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - share) <= 300
    assert sharding.balanced_shards(no_docs, 16).count() == 0

"""Exact copies, near copies, components and repeated passages against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

from shiftframe.llm import exact_dedup, graph, passages, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_copies_are_grouped_by_lower_cased_ascii(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    found = exact_dedup.mark_duplicates(odd_docs).collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: (r.text or "").translate(LOWER) for r in rows}
    for r in found:
        ids = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_one_row_per_text_stays_whatever_repeats(spark, odd_docs, no_docs):
    twice = odd_docs.union(odd_docs)
    nameless = twice.union(spark.createDataFrame([(None, "only here", "xx", "s1", 1)] * 2, odd_docs.schema))
    kept = exact_dedup.drop_duplicates(nameless)
    assert kept.columns == odd_docs.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {(r.text or "").translate(LOWER) for r in nameless.collect()}
    assert exact_dedup.drop_duplicates(no_docs).count() == exact_dedup.mark_duplicates(no_docs).count() == 0


def plain_simhash(text, shingle):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(codes):
    """The least position reachable over links of at most 3 bits."""
    root = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes[:i]):
                if (a ^ b).bit_count() <= 3 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_near_copies_match_all_pairs(odd_docs, no_docs):
    rows = odd_docs.orderBy("doc_id").collect()
    codes = [plain_simhash(r.text, 3) for r in rows]
    roots = brute_components(codes)
    found = {r.doc_id: (r.simhash & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {r.doc_id: (c, rows[k].doc_id) for r, c, k in zip(rows, codes, roots)}
    kept = simhash.drop_near_duplicates(odd_docs.union(odd_docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({rows[k].doc_id for k in roots})
    assert kept.columns == odd_docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


def test_trie_join_finds_every_link():
    rng = random.Random(5)
    codes = set()
    for _ in range(40):
        base = rng.getrandbits(58)
        for _ in range(12):
            code = base
            for _ in range(rng.randint(0, 5)):
                code ^= 1 << rng.randrange(58)
            codes.add(code)
    codes = sorted(codes)
    assert simhash.trie_links(np.array(codes, np.uint64), 0, 6, 3).tolist() == brute_components(codes)


def test_components_of_chains_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    edges += [(200 + i, 199) for i in range(1, 50)] + [(100, 101)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {101: 100, 102: 100} | {200 + i: 199 for i in range(1, 50)}
    assert found == want


def test_repeated_windows_are_removed_everywhere(odd_docs, no_docs):
    rows = odd_docs.collect()
    words = {r.doc_id: (r.text or "").encode().split() for r in rows}
    for length in (8, 35):
        seen = Counter(tuple(w[i:i + length]) for w in words.values() for i in range(len(w) - length + 1))
        found = {r.doc_id: r for r in passages.remove_repeated(odd_docs, length).collect()}
        assert len(found) == len(rows)
        for key, w in words.items():
            gone = [False] * len(w)
            for i in range(len(w) - length + 1):
                if seen[tuple(w[i:i + length])] > 1:
                    gone[i:i + length] = [True] * length
            want = b" ".join(x for x, g in zip(w, gone) if not g).decode()
            assert (found[key].n_words, found[key].n_removed, found[key].kept_text) == (len(w), sum(gone), want)
    assert passages.remove_repeated(no_docs).count() == 0

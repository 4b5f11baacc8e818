"""Language of texts by a linear-chain conditional random field over their words.

Each word gets scores from its affixes, character n-grams and the languages'
lexicons; learned transitions tie neighbours together.  Forward-backward labels
the words, so that a text may switch its language, and the text takes the
language of most of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.llm.text import free_name

LETTERS = regex.compile(r"\p{L}+")
#: Rows per language to learn from, at most, and the lexicon of each language.
TRAINING_ROWS, LEXICON = 400, 1000
#: Parts that the texts of a language are ranked in before the best of all are.
PARTS = 8
#: Hashed features; words per training sequence, and how many sequences.
FEATURES, SEQUENCE, SEQUENCES, ROUNDS = 1 << 16, 24, 6000, 60
#: Words a worker remembers, and words it labels at a time: memory only.
KNOWN_WORDS, BATCH_WORDS = 300_000, 1_000_000


class Chain:
    """The model: weights of hashed word features, and of label transitions."""

    def __init__(self, samples: dict[str, list[str]], seed: int = 0):
        self.labels = sorted(samples)
        self.lexicon: dict[str, list[int]] = {}
        words = [[LETTERS.findall(t.lower()) for t in samples[x]] for x in self.labels]
        for label, texts in enumerate(words):
            for word, _ in Counter(chain.from_iterable(texts)).most_common(LEXICON):
                self.lexicon.setdefault(word, []).append(label)
        self.weights = np.zeros((FEATURES, len(self.labels)))
        self.moves = np.zeros((len(self.labels), len(self.labels)))
        if self.labels:
            self._fit([[t for t in texts if t] for texts in words], np.random.default_rng(seed))

    def features(self, word: str) -> list[int]:
        """Numbers of a lower-case word's features; the first ones stand for lexicons."""
        edged = f"^{word}$".encode()
        found = [crc32(edged[i:i + n]) for n in (2, 3, 4) for i in range(len(edged) - n + 1)]
        found += [crc32(b"<" + edged[:4]), crc32(edged[-4:] + b">"), crc32(b"bias")]
        size = FEATURES - len(self.labels)
        return [len(self.labels) + x % size for x in found] + self.lexicon.get(word, [])

    def scores(self, words: list[str]) -> np.ndarray:
        """Each word's score for each label."""
        found = [self.features(w) for w in words]
        if not found:
            return np.zeros((0, len(self.labels)))
        sizes = np.array([len(f) for f in found])
        flat = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        return np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes)

    def _spliced(self, words: list[list[list[str]]], rng) -> tuple[list[list[str]], np.ndarray]:
        """Sequences put together from pieces of the samples, in changing languages."""
        usable = [i for i, texts in enumerate(words) if texts]
        sequences, labels = [], np.zeros((SEQUENCES, SEQUENCE), np.int64)
        for row in range(SEQUENCES):
            sequence: list[str] = []
            label = int(rng.choice(usable))
            while len(sequence) < SEQUENCE:
                if rng.random() < 0.3:
                    label = int(rng.choice(usable))
                text = words[label][rng.integers(len(words[label]))]
                at = int(rng.integers(len(text)))
                piece = text[at:at + int(rng.integers(4, 16))][:SEQUENCE - len(sequence)]
                labels[row, len(sequence):len(sequence) + len(piece)] = label
                sequence += piece
            sequences.append(sequence)
        return sequences, labels

    def _fit(self, words: list[list[list[str]]], rng) -> None:
        """Maximise the penalised likelihood of the spliced sequences with Adam."""
        if not any(words):
            return
        sequences, labels = self._spliced(words, rng)
        numbers: dict[str, int] = {}
        ids = np.array([[numbers.setdefault(w, len(numbers)) for w in s] for s in sequences])
        found = [self.features(w) for w in numbers]
        sizes = np.array([len(f) for f in found])
        flat, n = np.concatenate([np.array(f) for f in found]), len(self.labels)
        truth = np.eye(n)[labels]
        pairs = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])
        state = [np.zeros_like(x) for x in (self.weights, self.weights, self.moves, self.moves)]
        for turn in range(1, ROUNDS + 1):
            scores = np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes)[ids]
            marginal, moved = self._expect(scores)
            error = (marginal - truth).reshape(-1, n)
            by_word = np.stack([np.bincount(ids.ravel(), error[:, k], len(sizes)) for k in range(n)], axis=1)
            slope = np.stack([np.bincount(flat, np.repeat(by_word[:, k], sizes), FEATURES) for k in range(n)], axis=1)
            for i, (value, grad) in enumerate(((self.weights, slope / SEQUENCES + 1e-4 * self.weights),
                                               (self.moves, (moved - pairs) / SEQUENCES + 1e-4 * self.moves))):
                mean, square = state[2 * i:2 * i + 2]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                value -= 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)

    def _expect(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of sequences of one length, and expected transitions."""
        local, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(self.moves)
        ahead, back = local.copy(), np.ones_like(local)
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, scores.shape[1]):
            ahead[:, t] *= ahead[:, t - 1] @ move
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(scores.shape[1] - 2, -1, -1):
            back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ move.T
            back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        both = ahead * back
        next_one = local[:, 1:] * back[:, 1:]
        joint = np.einsum("sti,ij,stj->stij", ahead[:, :-1], move, next_one)
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        return both / both.sum(axis=2, keepdims=True), joint.sum(axis=(0, 1))

    def word_labels(self, local: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Label probabilities of all words of texts that follow each other.

        ``local`` holds the words' exponentiated scores.  All texts take a step
        together, the longest first, so that those still going are a prefix.
        """
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        going = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), "right")
        move = np.exp(self.moves)
        ahead, back = local / local.sum(axis=1, keepdims=True), np.ones_like(local)
        for t in range(1, len(going)):
            at = starts[:going[t]] + t
            here = local[at] * (ahead[at - 1] @ move)
            ahead[at] = here / here.sum(axis=1, keepdims=True)
        for t in range(len(going) - 1, 0, -1):
            at = starts[:going[t]] + t
            here = (back[at] * local[at]) @ move.T
            back[at - 1] = here / here.sum(axis=1, keepdims=True)
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: Column | None = None) -> Chain:
    """A model from up to ``TRAINING_ROWS`` distinct texts per language, the first by ``order``.

    By default that is a hash of the text.  Rows without a text or language teach nothing.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("code"),
                       (F.xxhash64(text_col) if order is None else order).alias("place")).dropna(subset=["text", "lang"])
    # Hashes are chosen first, so that copies cost no place and only chosen texts are shuffled;
    # first within parts of each language, as one language may have most texts.
    part = F.pmod("code", F.lit(PARTS))
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("place", "code"))
    chosen = (rows.groupBy("lang", "code").agg(F.min("place").alias("place"))
              .withColumn("in_part", first("lang", part)).filter(F.col("in_part") <= TRAINING_ROWS).drop("in_part")
              .withColumn("place", first("lang")).filter(F.col("place") <= TRAINING_ROWS))
    texts = rows.drop("place").join(F.broadcast(chosen), ["lang", "code"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(texts.toLocalIterator(), key=lambda r: (r.lang, r.place)):
        samples.setdefault(row.lang, []).append(row.text)
    return Chain(samples)


class Reader:
    """Labels batches of texts in one process, remembering the scores of words."""

    def __init__(self, model: Chain):
        self.model, self.known = model, {}
        self.table = np.zeros((0, len(model.labels)))

    def texts(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        words = [LETTERS.findall((t or "").lower()) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.table = {}, self.table[:0]
        new = list(set(chain.from_iterable(words)) - self.known.keys())
        scores = self.model.scores(new)
        self.table = np.concatenate([self.table, np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))])
        self.known |= zip(new, range(len(self.known), len(self.known) + len(new)))
        sizes = np.array([len(w) for w in words])
        labels, certain = ["und"] * len(texts), [0.0] * len(texts)
        if sizes.any() and self.model.labels:
            ids = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
            found = np.flatnonzero(sizes)
            chances = self.model.word_labels(self.table[ids], sizes[found])
            means = np.add.reduceat(chances, (np.cumsum(sizes) - sizes)[found]) / sizes[found, None]
            for i, mean in zip(found.tolist(), means):
                labels[i], certain[i] = self.model.labels[int(mean.argmax())], min(1.0, float(mean.max()))
        return labels, certain


def predict(docs: DataFrame, model: Chain, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``lang_pred`` and ``score``.

    ``score`` is the mean probability of that language over all words.  Texts that
    are null or have no letter get ``und`` and 0, as do all if nothing was learned.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    value = free_name(docs, "value")
    source = docs.select(F.col(f"`{text_col}`").alias(value), *[F.col(f"`{c}`") for c in kept])
    schema = source.drop(value).schema.add("lang_pred", "string").add("score", "double")
    names = schema.names
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            # Six bytes a word, about.
            weights = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(0)]) // 6
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(weights, (weights[at - 1] if at else 0) + BATCH_WORDS, "right")))
                part = batch.slice(at, end - at)
                labels, certain = reader.texts(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(labels, pa.string()), pa.array(certain, pa.float64())], names=names)
                at = end

    return source.mapInArrow(run, schema)

import os
import random

import pytest

#: Odd texts that every operator must take: none, empty, blank, long, repeated, other scripts.
ODD = [None, "", " ", "\n\t \n", "a", "A", "word", "one two", "x" * 5000, "ab " * 4000, "Été Ärger ÉTÉ",
       "中文 没有 空格", "🙂 🙂🙂", "#*$ %&|<>", "l1\nl1\n\nl1", "\x1c\x85 nbsp\xa0x", "don't we'll I'D"]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts and seeded word salad, with repeated rows, null ids and columns named like results."""
    rng = random.Random(7)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    shared = " ".join(rng.choice(words) for _ in range(45))
    texts += [f"{rng.choice(words)} {shared} {rng.choice(words)}" for _ in range(6)] + texts[20:30] + ["ÉA", "éa", "Éa"]
    rows = [(i, t, rng.choice(["xx", "yy", None]), rng.choice(["s1", "s2", None]), i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)

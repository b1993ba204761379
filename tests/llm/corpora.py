"""Synthetic text generators and DataFrame helpers for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

LONG_TEXT = " ".join(f"w{i}" for i in range(60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 漢字 🙂",
    "a\x00b c d",
    "x" * 20_000,
    LONG_TEXT,
]


def generate_text(
    seed: int,
    num_words: int,
    alphabet: str = "abcdefghijklmnop",
    vocabulary: int = 3_000,
) -> str:
    """Generate random text from a vocabulary determined only by its alphabet and size, not by the seed."""
    vocab_rng = random.Random(alphabet)
    vocab_words = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 7)))
        for _ in range(vocabulary)
    ]
    return " ".join(random.Random(seed).choices(vocab_words, k=num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))

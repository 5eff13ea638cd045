"""Small documents made up for the tests: plain ones and every kind of odd one."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, ids string, n bigint, count string"
WORDS = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in ("n", "st", "m", "ring")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_documents(spark):
    """Columns named like the operators' own ones hold text that must not matter."""
    texts = [None, "", "  \n ", "one", "two words", prose(1, 200), prose(1, 200), prose(2, 60_000), "a" * 30_000,
             "é ß 漢字 🎉 it's <|endoftext|> x  y\n\n\nz", prose(3, 90), prose(4, 90)]
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 4 else None, "x", 7, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(5, 80), None, None, None, None, None)], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

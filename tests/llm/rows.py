"""Small made-up documents for the operator tests, among them odd ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Clashing names on purpose: operators must not trip over columns they don't know.
SCHEMA = "doc_id long, text string, lang string, source string, size long, score string, part string, word string"
SYLLABLES = {"aa": ["ba", "lo", "mi", "ta", "ren"], "bb": ["ük", "zsch", "orn", "eß", "wei"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "1234 5678", "é", "x" * 50_000, "ba lo " * 20_000, "\x00 \u2028 \U0001f600 \x1c", "\u0130stanbul \ufb01n"]


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text, lang, source), the clashing columns filled in."""
    return spark.createDataFrame([(*t, 1, "x", "y", None) for t in texts], SCHEMA)


def corpus(spark: SparkSession, n: int = 120, seed: int = 1) -> DataFrame:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, sentence(rng, lang, rng.randint(20, 80)), lang, f"s{i % 3}"))
    rows += [(n + i, text, None, None) for i, text in enumerate(odd_texts())]
    rows += [rows[0], (None, "ba lo mi", "aa", "s0")]
    return documents(spark, rows)

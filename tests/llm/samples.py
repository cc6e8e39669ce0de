"""Small document tables that the tests build; all texts, addresses and keys in them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

_STEMS = "ba ce di fo gu ka le mi no pu ra se ti vo wu ze al en ir os".split()


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Invented sentences; equal seeds give equal texts."""
    pick = random.Random(seed)
    out = ["".join(pick.choices(_STEMS, k=pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(out[at:at + per_line]) + "." for at in range(0, words, per_line))


def table(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
    rows = [(i, t, (langs or ["en"] * len(texts))[i], "made", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [
    None, "", " ", "\n\n\n", "one", "One two\tthree\x0bfour\x0cfive\r\nsix", "\x1c not a blank \x85 here   nor here",
    "naïve 你好 \U0001f600 café " * 9, prose(1, 60), prose(1, 60), prose(1, 60).upper(), prose(1, 56),
    "same line here with words\n" * 30, "# * $ % & | < > " * 8, "x" * 50_000, "9" * 30_000, "a.b@" * 5_000, "- " * 20_000,
    prose(2, 40_000), prose(3, 25) + "\n" + prose(1, 60),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows and keys, and columns named like the operators' own."""
    rows = [(i, t, None if i % 7 == 0 else "en", None, None) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[8], rows[8], (8, prose(5, 40), "fr", "made", 1), (None, prose(1, 60), "en", "made", 2), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("n", "id", "node", "group", "kept", "start", "row", "line", "hash", "component", "known", "n_words", "score", "first",
                 "gone", "gone_lines", "of_doc", "doc", "secrets", "known_secrets"):
        df = df.selectExpr("*", f"'other' AS `{name}`")
    return df

"""Find secrets in texts: assignments, access keys, long hexadecimal strings, and other strings of high entropy.

Only DataFrame functions run, so a scan is one pass over the documents without
a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.spans import blanked, count_of, in_order, inside_any, listed, no_spans, spans

WINDOW = 20
# Bits per character that a window must reach, for each class of characters. 99 of 100 random
# windows over 16, 32 (the fewest that keys of one letter case use), 62 and 64 characters do.
HEX_BITS = 2.9
ONE_CASE_BITS = 3.34
BOTH_CASES_BITS = 3.64
BASE64_BITS = 3.64
# For strings with more signs than base64 has by chance, such as paths and hyphenated words.
MIXED_BITS = 3.9

_KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = _KEYWORDS + "[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]+"
_ASSIGNED_VALUE = "^" + _KEYWORDS + "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"
_ACCESS = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
# A run of at least WINDOW characters with a digit and a letter in it.
_TOKEN = "A-Za-z0-9+/_=-"
_CANDIDATE = f"(?<![{_TOKEN}])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[{_TOKEN}]{{{WINDOW},}}+"
# The parts of such a run without signs that are long enough to be judged by themselves.
_PART = f"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{{{WINDOW},}}+"

# Strings that look random but are no secrets: UUIDs, documented sample keys, alphabets, dates with words.
# A sample word or alphabet counts only where it touches other letters or digits, not as a folder or name beside a key.
ALLOWED = (
    "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    "[A-Za-z0-9]EXAMPLE|EXAMPLE[A-Za-z0-9]",
    "(?i)[a-z0-9](?:abcdefghij|0123456789|1234567890)|(?:abcdefghij|0123456789|1234567890)[a-z0-9]",
    "^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}[A-Za-z/_-]*$",
)

_HEX_SET = "0123456789abcdef"
_MIXED_SET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def known_secrets(text: Column) -> Column:
    """Spans of the fixed rules: assigned values of 6 or more characters, access keys, hexadecimal strings."""
    assigned = F.filter(spans(text, _ASSIGN, "assign", 0),
                        lambda s: F.length(F.regexp_extract(s["found"], _ASSIGNED_VALUE, 1)) >= 6)
    return in_order(F.concat(assigned, spans(text, _ACCESS, "access", 1), spans(text, _HEX, "hex", 2)))


def highest_entropy(found: Column, characters: str) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``WINDOW`` neighbouring characters.

    The window moves one character at a time. Counts and their sum of
    ``n * log2(n)`` are corrected for the character that comes in and the one
    that leaves. Characters outside ``characters`` are not expected.
    """
    codes = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(characters), c) - 1)
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))

    def step(state: Column, i: Column) -> Column:
        entering, leaving = F.get(state["codes"], i), F.get(state["codes"], i - WINDOW)
        added = F.get(state["counts"], entering)
        grown = state["sum"] + F.get(weights, added + 1) - F.get(weights, added)
        left = F.get(state["counts"], leaving) + (leaving == entering).cast("int")
        total = F.when(leaving.isNull(), grown).otherwise(grown - F.get(weights, left) + F.get(weights, left - 1))
        counts = F.transform(state["counts"], lambda n, k: n + (k == entering).cast("int")
                             - F.coalesce((k == leaving).cast("int"), F.lit(0)))
        best = F.when(i >= WINDOW - 1, F.greatest(state["best"], math.log2(WINDOW) - total / WINDOW)).otherwise(state["best"])
        return F.struct(state["codes"].alias("codes"), counts.alias("counts"), total.alias("sum"), best.alias("best"))

    start = F.struct(codes.alias("codes"), F.array_repeat(F.lit(0), len(characters)).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.length(found) - 1), start, step, lambda state: state["best"])


def random_strings(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of strings with a window of high entropy for their class of characters, allowed ones left out.

    A string has at least one letter and one digit. Each long part without signs
    is judged by its own class, so a prefix such as ``key-`` does not hide a key.
    Allowed patterns, too, are matched with the part that is judged.
    """
    def permitted(judged: Column) -> Column:
        found = F.lit(False)
        for pattern in allowed:
            found = found | judged.rlike(pattern)
        return found

    def random_part(part: Column) -> Column:
        one_case = part.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$")
        return F.when(part.rlike("^[0-9a-fA-F]+$"), highest_entropy(F.lower(part), _HEX_SET) >= HEX_BITS).otherwise(
            highest_entropy(part, _MIXED_SET) >= F.when(one_case, ONE_CASE_BITS).otherwise(BOTH_CASES_BITS))

    def random_whole(found: Column) -> Column:
        signs = F.length(F.regexp_replace(found, "[A-Za-z0-9]|=+$", ""))
        base64 = found.rlike("[a-z]") & found.rlike("[A-Z]") & (signs * 8 <= F.length(found))
        return found.rlike("[+/_=-]") & (highest_entropy(found, _MIXED_SET) >= F.when(base64, BASE64_BITS).otherwise(MIXED_BITS))

    def suspicious(s: Column) -> Column:
        parts = F.regexp_extract_all(s["found"], F.lit(_PART), F.lit(0))
        return F.exists(parts, lambda p: ~permitted(p) & random_part(p)) | (~permitted(s["found"]) & random_whole(s["found"]))

    return F.filter(spans(text, _CANDIDATE, "entropy", 3), suspicious)


def secret_spans(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with two more columns, ``known_secrets`` and ``secrets``: spans of the fixed rules, and all spans.

    A string of high entropy is added where no fixed rule has found anything.
    Null and empty texts have empty lists. Every row is scanned by itself, so
    repeated rows stay; columns of these two names are replaced.
    """
    found = docs.withColumn("known_secrets", F.coalesce(known_secrets(F.col("text")), no_spans()))
    more = F.filter(random_strings(F.col("text"), allowed), lambda s: ~inside_any(s, F.col("known_secrets")))
    return found.withColumn("secrets", in_order(F.concat("known_secrets", F.coalesce(more, no_spans()))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets each fixed rule found, a digest of their places, and the places of all secrets."""
    known = F.col("known_secrets")
    return secret_spans(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), *(count_of(known, k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; ``n_chars`` follows if it exists.

    Every row stays, repeated ones too, with all its columns whatever their names. Null and empty texts
    stay as they are, and an empty table stays empty.
    """
    found = secret_spans(docs.select("text", F.struct("*").alias("row")))
    found = found.select("row", F.size("secrets").alias("n"), blanked(F.col("text"), F.col("secrets")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast("long")
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))

"""Rules for reading the raw feed's text fields.

Every feed field but ``row_ord`` arrives as text. These helpers turn that text
into typed values with built-in expressions only, so they run inside
whole-stage code generation and never raise on bad input: a value that does
not follow its rule becomes NULL, and callers decide whether that is a
reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a feed uses for "no value"; they count as NULL, as empty text does.
MISSING_TOKENS = ["", "NA", "NaN", "nan", "N/A", "NULL", "null", "None"]

# Date-time text: yyyy-MM-dd HH:mm:ss with an optional fraction of a second.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# Feed spot number: digits, optionally followed by ".0", after trimming spaces.
SPOT_PATTERN = r"^([0-9]+)(\.0)?\z"
# Stored key: an integral number, optionally written with a zero fraction (20.0).
INTEGRAL_PATTERN = r"^([+-]?[0-9]+)(\.0*)?\z"
# Amount: optional sign, digits, optional fraction and exponent; no comma.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A bare hour of the day, as some feeds send for stay times.
BARE_HOUR_PATTERN = r"^[0-9]{1,2}\z"

LABEL_MAX_CHARS = 50


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: "str | Column") -> Column:
    """The text, or NULL when it is empty or a missing-value token."""
    c = _col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def feed_time(c: "str | Column") -> Column:
    """Date-time text to a zoneless timestamp rounded to the second.

    Only ``yyyy-MM-dd HH:mm:ss`` with an optional fraction and a real calendar
    date qualifies; bare hours, date-only text and impossible dates give NULL.
    Half-up rounding needs only the first digit of the fraction.
    """
    c = _col(c)
    whole = F.substring(c, 1, 19).try_cast("timestamp_ntz")
    round_up = F.substring(c, 21, 1) >= F.lit("5")
    bumped = F.when(round_up, whole + F.expr("INTERVAL 1 SECOND")).otherwise(whole)
    return F.when(c.rlike(DATETIME_PATTERN), bumped)


def feed_spot_id(c: "str | Column") -> Column:
    """Feed spot number as a bigint: digits with an optional ``.0``."""
    t = F.trim(_col(c))
    digits = F.when(t.rlike(SPOT_PATTERN), F.regexp_extract(t, SPOT_PATTERN, 1))
    return digits.try_cast("bigint")


def integral_key(c: "str | Column") -> Column:
    """Stored-key conversion: trimmed integral text (``20`` or ``20.0``) that fits an int."""
    t = F.trim(_col(c))
    whole = F.when(t.rlike(INTEGRAL_PATTERN), F.regexp_extract(t, INTEGRAL_PATTERN, 1))
    return whole.try_cast("int").cast("bigint")


def amount(c: "str | Column") -> Column:
    """Amount text rounded half-up to cents; NULL when unreadable or beyond decimal(10,2)."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("decimal(10,2)"))


def label_fits(c: "str | Column") -> Column:
    """True when a label fits the stored text width."""
    return F.length(_col(c)) <= LABEL_MAX_CHARS


def bare_hour(c: "str | Column") -> Column:
    """The hour 0-23 when the trimmed text is a bare hour, else NULL."""
    t = F.trim(_col(c))
    h = F.when(t.rlike(BARE_HOUR_PATTERN), t.try_cast("int"))
    return F.when((h >= 0) & (h <= 23), h)


def canonical_label(c: "str | Column") -> Column:
    """Case- and white-space-insensitive form of a label (non-breaking space included)."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))

"""Text expressions shared by reports and change jobs."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive collation used where the source relied on the
# database's default collation (town filter, name ordering).
LOOSE_COLLATION = "UNICODE_CI_AI"
# Most numbers are written so. They need none of the slower steps for other scripts, signs and spaces.
_PLAIN_NUMBER = r"\A[0-9]{1,18}\z"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")


def loose(c: Column | str) -> Column:
    """Trimmed text under the case- and accent-insensitive collation."""
    return F.collate(strip_ws(c), LOOSE_COLLATION)


def title_words(c: Column | str) -> Column:
    """'request_pending_action' -> 'Request Pending Action'."""
    return F.initcap(F.regexp_replace(F.col(c) if isinstance(c, str) else c, "_", " "))


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    # Every Unicode decimal digit (category Nd) mapped to its ASCII digit,
    # generated from the Unicode database rather than listed by hand.
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Rewrite decimal digits of any script as ASCII digits."""
    src, dst = _digit_table()
    return F.translate(c, src, dst)


def integer_text(c: Column | str) -> Column:
    """The optionally signed digit run of a trimmed text, in ASCII, or null if it is not one."""
    raw = strip_ws(c)
    ok = raw.rlike(r"(?U)^[+-]?\d+$")
    return F.when(ok, ascii_digits(raw))


def parse_long_saturating(c: Column | str) -> Column:
    """Integer value of a digit text; runs too long for a bigint saturate at +-9.2e18.

    Null when the text is not an optionally signed run of decimal digits.
    """
    text, digits = F.col(c) if isinstance(c, str) else c, integer_text(c)
    big = F.when(digits.startswith("-"), F.lit(-(2**63 - 1))).otherwise(F.lit(2**63 - 1))
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("bigint")).when(
        digits.isNotNull(), F.coalesce(digits.try_cast("bigint"), big))


def parse_int_strict(c: Column | str) -> Column:
    """Integer value of a digit text when it fits a 32-bit int, else null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("int")).otherwise(integer_text(c).try_cast("int"))

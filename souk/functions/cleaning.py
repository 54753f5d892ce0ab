"""Column functions that turn raw report cells into typed values.

Every function maps ``Column -> Column`` and compiles to built-in Spark
expressions, so cleaning stays inside whole-stage code generation. Casts use
``try_cast`` / ``try_to_date`` because ANSI mode raises on bad input and raw
reports are full of blanks, dashes and junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is held as an exact fixed-point decimal: sums then do not depend on the
# order rows arrive in, so re-runs on a different partitioning agree to the paisa.
MONEY = "decimal(28,4)"

# The Unicode white-space characters (those Python's str.strip removes), so the
# no-break spaces spreadsheets leave behind are trimmed like ordinary spaces.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
               "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim white space, including Unicode spaces, from both ends."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def unquote(c: str | Column) -> Column:
    """Remove every double quote."""
    return F.regexp_replace(col(c), '"', "")


def key(c: str | Column) -> Column:
    """Key guard: trimmed text, or NULL when it is empty or 'nan' in any case.

    Callers drop rows whose key is NULL.
    """
    t = strip(c)
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None)).otherwise(t)


def text(c: str | Column) -> Column:
    """Dimension text: trimmed; NULL or 'nan' in any case becomes ''."""
    t = strip(c)
    return F.when(t.isNull() | (F.lower(t) == "nan"), F.lit("")).otherwise(t)


def money(c: str | Column) -> Column:
    """Money rule: strip '₹', '$' and thousands commas; blank or junk gives 0."""
    cleaned = F.regexp_replace(strip(c), "[₹$,]", "")
    return F.coalesce(cleaned.try_cast(MONEY), F.lit(0).cast(MONEY))


# What counts as a number: plain decimals, with or without exponent. Casts alone would also take
# "12d", "0x1p3" and "Infinity".
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def plain_number(cleaned: Column) -> Column:
    """Text as a double, or NULL where it isn't a plain number."""
    return F.when(cleaned.rlike(NUMBER), cleaned.try_cast("double"))


def count(c: str | Column) -> Column:
    """Count rule: drop commas, parse a number, truncate toward zero; junk gives 0."""
    cleaned = F.regexp_replace(col(c), ",", "")
    parsed = plain_number(cleaned).try_cast("bigint")
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def number(c: str | Column) -> Column:
    """Plain numeric coerce to double (commas removed); blank or junk gives 0."""
    cleaned = F.regexp_replace(strip(c), ",", "")
    return F.coalesce(plain_number(cleaned), F.lit(0.0))


def date_of(c: str | Column, *formats: str) -> Column:
    """First format that parses the trimmed text wins; none gives NULL."""
    t = strip(c)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def iso_date_part(c: str | Column) -> Column:
    """Date written before the 'T' of an ISO timestamp, taken as written (no zone shift)."""
    return F.try_to_date(F.substring_index(strip(c), "T", 1), "yyyy-MM-dd")


def pin(c: str | Column) -> Column:
    """Postal code: a trailing '.0' removed, then trimmed."""
    return strip(F.regexp_replace(col(c), r"\.0$", ""))


# Advertising types as reported under long or short names; anything else keeps
# its first ten characters upper-cased.
AD_TYPE_NAMES = {
    "SPONSORED PRODUCTS": "SP", "SP": "SP",
    "SPONSORED BRANDS": "SB", "SB": "SB",
    "SPONSORED DISPLAY": "SD", "SD": "SD",
}


def ad_type(c: str | Column) -> Column:
    u = F.upper(strip(c))
    out = F.substring(u, 1, 10)
    for name, code in AD_TYPE_NAMES.items():
        out = F.when(u == name, F.lit(code)).otherwise(out)
    return out


def day_count(c: str | Column) -> Column:
    """Whole days from text such as '15 days' or '30'; anything else gives 0."""
    first = F.element_at(F.split(strip(c), r"\s+"), 1)
    return F.coalesce(first.try_cast("int"), F.lit(0))

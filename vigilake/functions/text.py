"""Text expressions that reproduce Python's ``str.strip`` and ``str.title`` on Spark columns.

Spark's ``trim`` only removes ASCII spaces and ``initcap`` only capitalises after spaces, so
both differ from the rules the lake follows. These run as native expressions inside
whole-stage codegen; no Python code touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: Java's \s, Unicode separators (Z*), the
# information separators U+001C..U+001F and NEXT LINE U+0085.
_SPACE_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# Python's title() upper-cases a character after any non-cased character and lower-cases it
# after a cased one; "cased" is Unicode Lowercase, Uppercase or Titlecase_Letter.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# Spark's initcap title-cases only after a space. A private-use mark plus a space is put in
# front of every cased run that follows another non-cased character, then removed again.
_MARK = "\ue000"
_RUN_START = rf"([^{_CASED} ])(?=[{_CASED}])"



def _visible_ascii(ch: Column) -> Column:
    code = F.ascii(ch)
    return (code >= 33) & (code <= 126)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's ``str.strip()``.

    Most values start and end with a visible ASCII character and need no regex; only the
    others pay for the regular-expression replacement.
    """
    text = col.cast("string")
    clean = _visible_ascii(F.substring(text, 1, 1)) & _visible_ascii(F.substring(text, -1, 1))
    return F.when(clean, text).otherwise(F.regexp_replace(text, F.lit(_EDGE_SPACE), F.lit("")))


def title_case(col: Column) -> Column:
    """Title-case text by Python's rule: each run of cased letters gets one capital.

    Built from ``regexp_replace`` and ``initcap`` so it stays inside whole-stage codegen.
    Text already holding the private-use mark U+E000 would lose it.
    """
    marked = F.regexp_replace(col, F.lit(_RUN_START), F.lit(f"$1{_MARK} "))
    return F.regexp_replace(F.initcap(marked), F.lit(f"{_MARK} "), F.lit(""))


def bounded(col: Column, width: int) -> Column:
    """Cut text to a declared width, as a ``VARCHAR(n)`` cast does on write."""
    return F.substring(col.cast("string"), 1, width)


def is_digits(col: Column, length: int) -> Column:
    """True when the text is exactly ``length`` ASCII digits (NULL gives false).

    Anchored with ``\\z``: Java's ``$`` would also accept a trailing line break.
    """
    return F.coalesce(col.rlike(f"^[0-9]{{{length}}}\\z"), F.lit(False))


def is_four_digit_year(col: Column) -> Column:
    return is_digits(col, 4)


def is_calendar_month(col: Column) -> Column:
    """True for the twelve two-digit months '01' to '12'."""
    return F.coalesce(col.rlike(r"^(0[1-9]|1[0-2])\z"), F.lit(False))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))

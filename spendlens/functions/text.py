"""Text normalization: trimming, case conversion and accent removal."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.config import BLANK_TEXTS

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_BLANK = rf"(?i)\A(?U:\s)*+(?:{'|'.join(BLANK_TEXTS)})(?U:\s)*+\z"

# Every letter whose canonical decomposition starts with an ASCII letter; the last is U+212B.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x80, 0x212C))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isalpha()
}


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # rtrim scans the whole string, so skip it when the last byte is a visible ASCII character.
    ends_with_visible_ascii = F.substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    whitespace = F.lit(WHITE_SPACE)
    return F.ltrim(
        F.when(ends_with_visible_ascii, text).otherwise(F.rtrim(text, whitespace)),
        whitespace,
    )


def upper_case(text: Column | str) -> Column:
    """Convert to upper case using Unicode rules. Plain ``upper`` depends on the executor's JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def standard_form(text: Column) -> Column:
    """Trim and upper-case ``text`` so that case and padding variants group together."""
    return upper_case(strip(text))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or one of ``BLANK_TEXTS``, ignoring case and padding."""
    return text.isNull() | text.rlike(_BLANK)


def normalize_text(text: Column) -> Column:
    """Return the :func:`standard_form` of ``text``, or null if it is blank."""
    return F.when(~text.rlike(_BLANK), standard_form(text))


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``; null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def remove_accents(text: Column) -> Column:
    """Remove precomposed and combining diacritics from Latin letters."""
    translated = F.translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(translated, r"\p{M}", "")


def letters_and_digits(text: Column) -> Column:
    """Upper-case ``text``, remove accents and keep only A-Z and 0-9."""
    return F.regexp_replace(remove_accents(upper_case(text)), "[^A-Z0-9]", "")

"""Case- and accent-insensitive text normalization, and fixes for common data entry errors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

# Accented uppercase letters and their unaccented equivalents, aligned by position.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

# Manually entered placeholders for a missing value.
MISSING_MARKERS = ("", "-")

# Matches the UTF-8 bytes of a character from U+0080 to U+00FF incorrectly decoded as Latin-1.
MOJIBAKE_PATTERN = r"[\xC2\xC3][\x80-\xBF]"


def as_text(value: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(value, F.lit(""))


def trim_spaces(value: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, preserving tabs and other whitespace."""
    return F.trim(as_text(value))


def is_blank(value: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return trim_spaces(value) == ""


def is_missing(value: ColumnOrName) -> Column:
    """Check whether the text is blank or a single dash."""
    return trim_spaces(value).isin(*MISSING_MARKERS)


def fold(value: ColumnOrName) -> Column:
    """Uppercase the text and strip precomposed and combining accents, without trimming."""
    text = as_text(value)
    # Uppercase first, since that can add or absorb a combining mark. ASCII has no marks to strip.
    is_ascii = F.octet_length(text) == F.length(text)
    unaccented = F.translate(F.upper(text), ACCENTED + COMBINING_MARKS, UNACCENTED)
    return F.when(is_ascii, F.upper(text)).otherwise(unaccented)


def norm(value: ColumnOrName) -> Column:
    """Normalize a code or name for comparison: trim, uppercase and strip accents."""
    return fold(F.trim(value))


def remove_substrings(value: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Remove all occurrences of each substring, in order. Matching is case-sensitive."""
    text = as_text(value)
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def clean_name(value: ColumnOrName, noise: Iterable[str]) -> Column:
    """Remove ``noise`` from a name, collapse double spaces in a single pass, and normalize it."""
    return norm(F.replace(remove_substrings(value, noise), F.lit("  "), F.lit(" ")))


def has_mojibake(value: ColumnOrName) -> Column:
    """Check whether the text appears to contain UTF-8 incorrectly decoded as Latin-1."""
    return as_text(value).rlike(MOJIBAKE_PATTERN)


def repair_charset(value: ColumnOrName) -> Column:
    """Re-decode mojibake character pairs as UTF-8, leaving the surrounding text unchanged."""
    segments = F.split(
        as_text(value), f"(?={MOJIBAKE_PATTERN})|(?<={MOJIBAKE_PATTERN})"
    )

    def repair_segment(segment: Column) -> Column:
        decoded = F.encode(segment, "ISO-8859-1").cast("string")
        return F.when(segment.rlike(MOJIBAKE_PATTERN), decoded).otherwise(segment)

    return F.array_join(F.transform(segments, repair_segment), "")

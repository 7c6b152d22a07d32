"""Text helpers shared by all jobs for whitespace handling, blank detection and normalization."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DecimalType, TimestampType

# The Unicode White_Space characters and the separators U+001C to U+001F, in code point order.
WHITE_SPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    *(0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODE_POINTS))
WHITE_SPACE_RUN = r"[\x09-\x0D\x1C-\x1F\x85\p{Z}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. By default, Spark's `trim` removes only U+0020."""
    return F.trim(text, F.lit(WHITE_SPACE))


def strip_start(text: Column | str) -> Column:
    return F.ltrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only. Never returns null."""
    return F.coalesce(strip_start(text) == "", F.lit(True))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text for comparisons that ignore case and padding."""
    return F.lower(strip(text))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE_RUN, " "))


def transliterate_umlauts(lower_text: Column) -> Column:
    """Transliterate lowercase German umlauts and sharp s to ae, oe, ue and ss, including decomposed (NFD) umlauts."""
    for char, replacement in (
        ("ä", "ae"),
        ("ö", "oe"),
        ("ü", "ue"),
        ("ß", "ss"),
        ("\N{COMBINING DIAERESIS}", "e"),
    ):
        lower_text = F.replace(lower_text, F.lit(char), F.lit(replacement))
    return lower_text


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words of at least three characters, preserving order and internal hyphens."""
    return F.regexp_extract_all(
        transliterate_umlauts(F.lower(text)),
        F.lit(r"\p{L}[\p{L}\p{M}-]+[\p{L}\p{M}]"),
        0,
    )


def char_ngrams(text: Column | str, length: int) -> Column:
    """Return the distinct n-grams of `length` code points, extracted in a single pass regardless of text length."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return text.rlike(_alternation_pattern(substrings))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the literal prefixes."""
    return text.rlike(f"^(?:{_alternation_pattern(prefixes)})")


def _alternation_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literals, or never matches if `literals` is empty."""
    return "|".join(map(re.escape, literals)) or "(?!)"


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a scalar to a string, keeping distinct values distinct and exact numerics comparable across types."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return F.rtrim(F.rtrim(value.cast("string"), F.lit("0")), F.lit("."))
    return value.cast("string")

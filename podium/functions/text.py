"""String expressions. Unparseable input yields null instead of raising an error."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    isnull,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    translate,
    trim,
    unhex,
    when,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\v\f\r"


def trim_whitespace(text: Column) -> Column:
    """Strip ASCII whitespace from both ends, preserving non-breaking spaces."""
    return btrim(text, lit(ASCII_WHITESPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_number(text: Column, pattern: str, data_type: str = "bigint") -> Column:
    """Extract the first capture group of ``pattern`` as a number; null if there is no match or it overflows."""
    return regexp_extract(text, pattern, 1).try_cast(data_type)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a digits-only string as an integer."""
    return extract_number(text, r"\A([0-9]+)\z", data_type)


def extract_leading_number(text: Column) -> Column:
    """Extract the leading number, e.g. 241 in '241 from 14 countries'."""
    return extract_number(text, r"\A([0-9]+)")


def extract_inner_number(text: Column) -> Column:
    """Extract the first number surrounded by spaces, e.g. 14 in '241 from 14 countries'."""
    return extract_number(text, " ([0-9]+) ")


def extract_group_or_original(text: Column, pattern: str) -> Column:
    """Return the first capture group if ``pattern`` matches the entire string, otherwise the original string."""
    return regexp_replace(text, rf"\A{pattern}\z", "$1")


def substring_after_last(text: Column, separator: str) -> Column:
    """Return the substring after the last ``separator``, or the entire string if there is none."""
    return substring_index(text, separator, -1)


def last_segment(url: Column) -> Column:
    """Return the part of a URL after its last slash, or null if that part is empty."""
    return nullif(substring_after_last(url, "/"), lit(""))


def digest(text: Column) -> Column:
    """Compute a binary SHA-256 hash, so that long strings can be compared without shuffling them."""
    return unhex(sha2(text, 256))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of ``columns``, with a null flag for each because Spark's xxhash64 skips nulls."""
    return xxhash64(
        lit(0), *(part for name in columns for part in (isnull(name), col(name)))
    )


def normalize_name(name: Column) -> Column:
    """Normalize a name's case, Unicode form and whitespace, and strip its accents."""
    # Spark has no Unicode decomposition (NFD) function, so call the ICU library that it bundles.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), name, lit(False)
    )
    unaccented = regexp_replace(when(name.isNotNull(), decomposed), r"\p{M}", "")
    return trim(
        regexp_replace(
            lower(unaccented), f"[{ASCII_WHITESPACE}\N{NO-BREAK SPACE}]+", " "
        )
    )

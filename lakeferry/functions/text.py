"""Column expressions for string cleaning, pattern matching and length calculation."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    ltrim,
    nullif,
    replace,
    split,
    trim,
    url_encode,
)
from pyspark.sql.types import StringType, StructField

from lakeferry.functions.values import as_column, quoted_col, zero_if_null

PATTERN_SEPARATOR = ";"
_WILDCARDS = {"%": ".*", "_": "."}


def strip_newlines(text: Column | str) -> Column:
    """Remove all CR and LF characters without inserting spaces. Nulls are preserved."""
    return replace(replace(text, lit("\n")), lit("\r"))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_business_code(code: Column | str) -> Column:
    """Trim spaces and leading zeros from a master data code. Return null if the result is empty."""
    return null_if_empty(ltrim(trim(code), lit("0")))


def url_quote(text: Column | str) -> Column:
    """Form-encode text, leaving only ASCII letters, digits and `_.-~` unescaped."""
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def regex_full_match(
    text: Column | str, pattern: str, ignore_case: bool = False
) -> Column:
    """Check whether a regex matches the entire text, including any trailing newline."""
    flags = "siu" if ignore_case else "s"
    return as_column(text).rlike(rf"(?{flags})\A(?:{pattern})\z")


def like_any(text: Column | str, patterns: str, ignore_case: bool = False) -> Column:
    """Check whether the text matches any of the `;`-separated LIKE patterns. Patterns are not trimmed."""
    alternatives = (
        "".join(
            _WILDCARDS.get(character) or re.escape(character) for character in pattern
        )
        for pattern in patterns.split(PATTERN_SEPARATOR)
    )
    return regex_full_match(text, "|".join(alternatives), ignore_case)


def split_non_empty(text: Column | str, separator: str) -> Column:
    """Split text on a regex and drop empty strings from the result."""
    return array_remove(split(text, separator), "")


def total_string_length(fields: Iterable[StructField]) -> Column:
    """Return each row's total length in code points across the string columns in `fields`, treating null as 0."""
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    return sum(
        (zero_if_null(length(quoted_col(name))) for name in string_columns),
        lit(0).cast("bigint"),
    )

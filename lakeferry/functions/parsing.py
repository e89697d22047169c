"""Strict parsers for untrusted text. Each returns null unless the entire value has the expected format.

Spark's casts trim whitespace, accept partial dates and ignore trailing content after a JSON value, which
would let malformed input pass as valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    size,
    when,
)

from lakeferry.functions.text import regex_full_match
from lakeferry.functions.values import as_column

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast text to `data_type` if it fully matches `pattern`, otherwise return null."""
    return when(regex_full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_unsigned_int(text: Column | str, max_digits: int = 18) -> Column:
    """Parse an unsigned integer of up to `max_digits` digits."""
    return cast_if_matches(text, f"[0-9]{{1,{max_digits}}}", "bigint")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return cast_if_matches(text, DATE_PATTERN, "date")


def parse_timestamp(text: Column | str, decimals: int = 3) -> Column:
    """Parse a valid `timestamp_ntz` in yyyy-MM-dd HH:mm:ss format with exactly `decimals` fractional digits."""
    return cast_if_matches(
        text, rf"{DATE_PATTERN} {TIME_PATTERN}\.[0-9]{{{decimals}}}", "timestamp_ntz"
    )


def parse_quantity(text: Column | str, signed: bool = True) -> Column:
    """Parse a decimal with up to nine integer digits and three decimal places."""
    sign = "-?" if signed else ""
    return cast_if_matches(text, sign + r"[0-9]{1,9}(?:\.[0-9]{1,3})?", "decimal(12,3)")


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a select so that Catalyst won't inline it into downstream filters."""
    return explode(array(expr))


def json_object(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse text that is exactly one JSON object and return the given fields as a struct of variants.

    The text is parsed as the first element of an array. The second is a sentinel holding the text's own hash, which
    the input cannot forge. Trailing content makes the array invalid, closes it early or adds elements to it.
    """
    schema = (
        "array<struct<"
        + ", ".join(f"`{name}`: variant" for name in fields)
        + ", _seal: string>>"
    )
    sentinel = md5(text)
    objects = from_json(
        concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]')),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        array(objects),
        lambda parsed: (size(parsed) == 2) & (get(parsed, 1)["_seal"] == sentinel),
    )
    return get(get(validated, 0), 0)


def json_string(variant: Column | str) -> Column:
    """Extract a JSON string from a variant. Numbers and nested values are not coerced and return null."""
    return when(
        schema_of_variant(variant) == "STRING", as_column(variant).try_cast("string")
    )


def json_boolean(variant: Column | str) -> Column:
    """Extract a JSON boolean from a variant. The strings "true" and "false" are not coerced and return null."""
    return when(
        schema_of_variant(variant) == "BOOLEAN", as_column(variant).try_cast("boolean")
    )

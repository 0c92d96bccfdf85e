"""Strict JSON parsing that accepts only RFC 8259 input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    sha2,
    size,
    to_json,
    transform,
    when,
)

# Overrides the parser's default limits, which treat strings over 20 million characters, numbers over 1,000 digits
# and nesting over 1,000 levels as malformed.
MAX_TEXT_LENGTH = 2**31 - 1

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(
        ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(MAX_TEXT_LENGTH)
    ),
    "columnNameOfCorruptRecord": "error",
}


def from_strict_json(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`; null unless the entire input is one well-formed value of that type.

    `from_json` stops after the first value and ignores trailing content. To detect it, the input is wrapped
    in an envelope with a sentinel key, which directly follows the first value only if there is no trailing
    content. The sentinel is the input's own SHA-256, so the input cannot contain it.
    """

    def parse(sentinel: Column) -> Column:
        envelope = concat(
            lit('{"parts":{"text":['), text, lit('],"'), sentinel, lit('":[]}}')
        )
        parsed = from_json(
            envelope,
            f"parts MAP<STRING, ARRAY<{data_type}>>, error STRING",
            _STRICT_JSON_OPTIONS,
        )
        return _evaluate_once(parsed, lambda result: unwrap(result, sentinel))

    def unwrap(result: Column, sentinel: Column) -> Column:
        values = result["parts"]["text"]
        has_expected_keys = map_keys(result["parts"]) == array(lit("text"), sentinel)
        return when(
            result["error"].isNull() & has_expected_keys & (size(values) == 1),
            values[0],
        )

    return _evaluate_once(sha2(text, 256), parse)


def is_strict_json(text: Column) -> Column:
    """Return whether `text` is exactly one well-formed JSON value of any type.

    Only a single value is valid both inside an array and as an object member's value, because the two contexts
    continue and terminate in incompatible ways. The parser only skips over the input, regardless of nesting depth.
    """

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        envelope = concat(lit(prefix), text, lit(suffix))
        return from_json(envelope, "unused INT, error STRING", _STRICT_JSON_OPTIONS)[
            "error"
        ].isNull()

    return (
        text.isNotNull()
        & is_valid_when_wrapped('{"text":[', "]}")
        & is_valid_when_wrapped('{"text":', "}")
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialise `value` to compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so it is evaluated once, however often `func` references it."""
    return transform(array(value), func)[0]

"""Strict parsing of JSON generated by a model or another program."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_SEAL, _DAMAGE = "_seal", "_damage"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_MARK = "~"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _DAMAGE,
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def parse_json_object(
    text: Column, *keys: str, kind: DataType = VariantType()
) -> Column:
    """Parse the given top-level keys into a struct of `kind` fields; null unless the text is one valid JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text is parsed as the
    middle element of an array, between two sentinels that hold its hash and so cannot be forged by the input.
    """
    checksum = xxhash64(text)
    wrapped_json = format_string(
        f'{{"items":[{{"{_SEAL}":%1$d}},%2$s,{{"{_SEAL}":%1$d}}]}}', checksum, text
    )
    item_schema = StructType([StructField(key, kind) for key in keys]).add(
        _SEAL, VariantType()
    )
    schema = (
        StructType().add("items", ArrayType(item_schema)).add(_DAMAGE, StringType())
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        header, document, footer = (get(parsed["items"], index) for index in range(3))
        header_ok, footer_ok = (
            try_variant_get(sentinel[_SEAL], "$", "bigint") == checksum
            for sentinel in (header, footer)
        )
        return when(
            parsed[_DAMAGE].isNull() & header_ok & footer_ok, document.dropFields(_SEAL)
        )

    return _evaluate_once(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), validate_and_unwrap
    )


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for numbers and all other types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def extract_json_string(text: Column, key: str) -> Column:
    """Extract the string value of a top-level JSON key, or null. If the key is duplicated, the last value is used.

    Values are parsed as strings because variants reject nested duplicate keys. Every JSON string is first prefixed
    with a marker, which distinguishes actual strings from other values serialized as text.
    """
    prefixed = parse_json_object(
        regexp_replace(text, _STRING, f'"{_MARK}$1'), _MARK + key, kind=StringType()
    )
    return _evaluate_once(
        prefixed[_MARK + key],
        lambda value: when(value.startswith(_MARK), substr(value, lit(2))),
    )

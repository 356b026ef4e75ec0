"""Strict JSON parsing with Spark's built-in parser.

``from_json`` stops after the first value and ignores trailing content, so '{} junk' would parse as an object.
To detect this, each input is wrapped in an array and followed by a sentinel. The sentinel is parsed as the
second element only if the input was exactly one JSON value.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wardlake.functions.basics import ColumnOrName, evaluate_once
from wardlake.schemas import TEXT, record

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
# Random, so that no sender can forge it.
_END_SENTINEL = uuid4().hex[:12]

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
STRING_TOKEN = f'"{_REST_OF_STRING}'


def _parse_wrapped(text: ColumnOrName, schema: StructType) -> Column:
    wrapped = concat(
        lit('{"_enclosed":['), text, lit(',{"_end":"' + _END_SENTINEL + '"}]}')
    )
    return from_json(
        wrapped,
        record(_enclosed=ArrayType(record(schema, _end=TEXT)), _corrupt=TEXT),
        _STRICT_OPTIONS,
    )


def _extract_single_object(parsed: Column) -> Column:
    values = parsed["_enclosed"]
    is_valid = (
        parsed["_corrupt"].isNull()
        & (array_size(values) == 2)
        & (get(values, 1)["_end"] == _END_SENTINEL)
    )
    return when(is_valid, get(values, 0))


def with_json_object(
    df: DataFrame, output_col: str, text: ColumnOrName, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct ``output_col``, which is null unless it is one JSON object matching the schema.

    Missing, null and unknown fields are allowed. String fields accept any value as its JSON text.
    """
    parsed_df = df.withColumn(output_col, evaluate_once(_parse_wrapped(text, schema)))
    return parsed_df.withColumn(output_col, _extract_single_object(col(output_col)))


def json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse like ``with_json_object``, but return a column expression. Each use parses the input again."""
    return transform(array(_parse_wrapped(text, schema)), _extract_single_object)[0]


def is_json_object(text: ColumnOrName) -> Column:
    """Return true if the input is exactly one JSON object, regardless of its fields."""
    return json_object(text, record()).isNotNull()


def strip_plain_values(text: ColumnOrName) -> Column:
    """Blank simple values as a fast pre-pass for ``skeleton``. Keys, types and validity are preserved for any input."""
    key_suffix_pattern = r'"(?<=\w"): ?'
    without_strings = regexp_replace(
        text, key_suffix_pattern + r'"[^"\\\x00-\x1f]*+"', '":""'
    )
    return regexp_replace(
        without_strings, key_suffix_pattern + r"[1-9]\d*+(?:\.\d++)?+(?=[,}])", '":0'
    )


def skeleton(valid_json: ColumnOrName) -> Column:
    """Return the JSON text with every string value emptied and every number set to 0, preserving keys."""
    without_strings = regexp_replace(
        valid_json, rf'({STRING_TOKEN}\s*+:)|("){_REST_OF_STRING}', "$1$2$2"
    )
    return regexp_replace(
        without_strings, rf'\G((?:{STRING_TOKEN}|[^"\d-]++)*+)[-\d][-+.\deE]*+', r"$1\0"
    )


def get_object_entries(object_text: ColumnOrName) -> Column:
    """Return a JSON object's (key, value) entries with values as strings. Duplicate keys keep their last value."""

    def deduplicate_keys(pairs: Column) -> Column:
        keys = pairs["key"]
        deduplicated = F.filter(
            pairs,
            lambda pair, i: ~array_contains(F.slice(keys, i + 2, size(keys)), pair.key),
        )
        return when(size(array_distinct(keys)) == size(keys), pairs).otherwise(
            deduplicated
        )

    entries = map_entries(from_json(object_text, "map<string,string>"))
    return transform(array(entries), deduplicate_keys)[0]


def get_json_type(skeleton_value: Column) -> Column:
    """Return the JSON type of a value in a ``skeleton``, where strings are empty and cannot resemble other types."""
    first_char = substring(skeleton_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "0", "number")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("boolean")
    )

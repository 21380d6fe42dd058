"""Parse and serialize JSON objects, preserving the original representation of their values.

Spark's JSON functions are too lenient for these jobs: they accept trailing text after the
object, normalize ``7.50`` to ``7.5``, and do not distinguish the number ``20240131`` from the
string ``"20240131"``. To preserve values, each number is wrapped in a marker-prefixed string before
``from_json`` runs. Strings that could be mistaken for another type also get the marker. In this
module, a *value* is a field parsed from such a line; decode it with ``field_text``, ``json_type``
or ``text_array``. For example, with ``#`` as the marker::

    {"a": 7.50, "b": "7.50", "c": "[1]", "d": [1]}
    {"a": "#7.50", "b": "7.50", "c": "#[1]", "d": ["#1"]}
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Writer options that keep explicit nulls and microseconds, both of which Spark drops by default.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A Unicode noncharacter, reserved for internal use by applications.
_MARKER = chr(0xFDD0)

# Possessive quantifiers prevent backtracking and stack overflows on long lines.
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches the start of string content that needs a marker.
_AMBIGUOUS_STRING_PREFIX = rf'[\[{{{_MARKER}]|true"|false"|\\u(?i:fdd0)'
_UNMARKED_SPAN = rf'(?:"(?!{_AMBIGUOUS_STRING_PREFIX}){_STRING_BODY}"|[^"\d-]+)*+'
# Each match is anchored to the end of the previous one, so it never starts inside a string.
_NEXT_TO_MARK = rf'\G({_UNMARKED_SPAN})(?:({_NUMBER})(?=\s*[,\]}}])|"({_STRING_BODY})")'
# Matches a marked number or the start of a marked string in a serialized array or object.
_NESTED_MARKER = rf'(?<!\\)(?:"{_MARKER}(-?\d[^"]*)"|("){_MARKER})'

JSON_STRING = f'"{_STRING_BODY}"'

# Values that are ambiguous when parsed without markers: text that may be a normalized number,
# array or object and, for timestamps, eight digits, which are a date only if originally a string.
_AMBIGUOUS_TEXT = rf'^(?:[\[{{"{_MARKER}]|-?\d+\.|0\z)'
_AMBIGUOUS_TIME = rf"{_AMBIGUOUS_TEXT}|^\d{{8}}\z"


def with_fields(
    df: DataFrame, json_col: str, texts: Sequence[str] = (), times: Sequence[str] = ()
) -> DataFrame:
    """Add a ``fields`` struct containing the requested top-level values of ``json_col``.

    The struct is null unless the input is exactly one JSON object. For duplicate keys, the last
    value is kept. List fields that will be passed to ``parse_timestamp`` in ``times``.

    Adding markers costs more than parsing, so only the few rows with ambiguous values are reparsed.
    """
    patterns = dict.fromkeys(texts, _AMBIGUOUS_TEXT) | dict.fromkeys(
        times, _AMBIGUOUS_TIME
    )
    schema = StructType([StructField(name, StringType()) for name in patterns])
    sentinel_key = schema.names[0]
    unmarked = col("_plain")
    values = get(unmarked["line"], 0)
    is_ambiguous = reduce(
        or_, (values[name].rlike(pattern) for name, pattern in patterns.items())
    )
    parsed = when(
        is_ambiguous, _parse(_add_type_markers(json_col), schema, sentinel_key)
    ).otherwise(unmarked)
    first_pass_df = df.withColumn("_plain", _parse(json_col, schema, sentinel_key))
    return _with_single_object(first_pass_df, parsed, sentinel_key, "fields").drop(
        "_plain"
    )


def with_members(df: DataFrame, json_col: Column | str) -> DataFrame:
    """Add a ``members`` array of all top-level ``(key, value)`` pairs.

    Parsing follows the same rules as ``with_fields``, but type markers are always applied, so the
    values can be passed to ``json_type`` and ``json_literal``.
    """
    parsed = _parse(
        _add_type_markers(json_col), MapType(StringType(), StringType()), "end"
    )
    keys = map_keys("members")
    entries = map_entries("members")
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry.key)
        == size(keys) - index,
    )
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    return _with_single_object(df, parsed, "end", "members").withColumn(
        "members", when(has_duplicate_keys, deduplicated_entries).otherwise(entries)
    )


def _add_type_markers(text: Column | str) -> Column:
    return regexp_replace(text, _NEXT_TO_MARK, f'$1"{_MARKER}$2$3"')


def _parse(text: Column | str, element_type: DataType, sentinel_key: str) -> Column:
    """Parse the text with a sentinel appended, which is second only if the text is one value."""
    wrapped = concat(
        lit('{"line":['), text, lit(f',{{"{sentinel_key}":"{_MARKER}"}}]}}')
    )
    schema = (
        StructType().add("line", ArrayType(element_type)).add("error", StringType())
    )
    return from_json(wrapped, schema, _STRICT_JSON)


def _with_single_object(
    df: DataFrame, parsed: Column, sentinel_key: str, output_col: str
) -> DataFrame:
    line = col("_parsed.line")
    is_single_object = isnull("_parsed.error") & (get(line, 1)[sentinel_key] == _MARKER)
    return (
        df.withColumn("_parsed", parsed)
        # The generator blocks predicate pushdown, so downstream filters cannot repeat the parse.
        .withColumn(
            output_col, explode_outer(array(when(is_single_object, line[0])))
        ).drop("_parsed")
    )


def field_text(value: Column) -> Column:
    """Decode a value to text.

    Strings are unquoted, numbers and booleans keep their original representation, and arrays and
    objects become compact JSON.
    """
    return (
        when(value.startswith(_MARKER), substr(value, lit(2)))
        .when(
            value.startswith("[") | value.startswith("{"),
            regexp_replace(value, _NESTED_MARKER, "$1$2"),
        )
        .otherwise(value)
    )


def json_type(value: Column) -> Column:
    """Return the name of a value's original JSON type."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith(_MARKER) & value.rlike(r"^.-?\d"), "number")
        .otherwise("string")
    )


def text_array(value: Column) -> Column:
    """Decode each element of a JSON array with ``field_text``; return null for other types."""
    return when(
        value.startswith("["), transform(from_json(value, "array<string>"), field_text)
    )


def json_string(text: Column) -> Column:
    """Serialize text as a JSON string, and null as ``null``."""
    return btrim(to_json(array(text)), lit("[]"))


def json_literal(value: Column) -> Column:
    """Serialize a value back to JSON."""
    text = field_text(value)
    return when(json_type(value).isin("string", "null"), json_string(text)).otherwise(
        text
    )


def to_payload(*columns: Column | str) -> Column:
    """Serialize typed columns as a single JSON object."""
    return to_json(struct(*columns), LOSSLESS_JSON)

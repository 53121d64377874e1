"""Reading the records out of a feed page, ``{"response": {"data": [record, ...]}}``.

``from_json`` alone is too forgiving for a feed that gets cut off: it ignores whatever follows the
first value, and can't tell broken JSON from sound JSON of another shape. So the body is parsed as
the first element of an array whose second is an end mark. Only a body that is exactly one JSON
value leaves the mark in second place.

The parser also rewrites numbers, ``1.10`` as ``1.1`` and ``1e3`` as ``1000.0``. So all but plain
integers are turned into marked strings before parsing, and back when a field is read.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_filter,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substr,
    substring,
    transform,
    transform_values,
    when,
    zip_with,
)

RECORD_TYPE = "map<string, string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "idlewatt_end_of_body"

# Matches a JSON string, which may be unterminated in a truncated body.
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"

_NUMBER_MARKER = "idlewatt_number_as_sent:"
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE\d])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
# \G anchors each match to the end of the previous one, so a match can't start inside a string.
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|{_PLAIN_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
_MARKED_NUMBER = rf'"?{_NUMBER_MARKER}([^"]++)"?'

# Maps the first character of a non-numeric value to its JSON type, after strings are tagged.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _tag_strings(body: Column, tag: str) -> Column:
    """Prefix every JSON string, including keys, with a tag that identifies it after parsing."""
    return regexp_replace(body, _STRING_LITERAL, f'"{tag}$1') if tag else body


def _envelope_schema(element_type: str, tag: str) -> str:
    return f"{tag}response: struct<{tag}data: array<{element_type}>>"


def _parse_records_fast(body: Column, tag: str) -> Column:
    """Parse a valid page whose records are all objects in one pass; return null otherwise."""
    prefix = lit('{"parts":[')
    suffix = lit(f',{{"{_END_SENTINEL}":true}}]}}')
    parsed = from_json(
        concat(prefix, _tag_strings(body, tag), suffix),
        f"parts array<struct<{_envelope_schema(RECORD_TYPE, tag)}, {_END_SENTINEL}: boolean>>, misfit string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def extract_records(wrapper: Column) -> Column:
        parts = wrapper["parts"]
        is_valid = wrapper["misfit"].isNull() & get(parts, 1)[_END_SENTINEL]
        return when(is_valid, parts[0][f"{tag}response"][f"{tag}data"])

    return _let(parsed, extract_records)


def is_valid_json(body: Column) -> Column:
    """Return whether a body is exactly one JSON value. The result is never null."""
    wrapped = concat(lit("["), body, lit(f',"{_END_SENTINEL}"]'))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1).eqNullSafe(
        _END_SENTINEL
    )


def _extract_data_elements(body: Column, tag: str) -> Column:
    """Return the elements of ``response.data`` as strings; empty if there is no such array."""
    page = from_json(
        _tag_strings(body, tag), f"struct<{_envelope_schema('string', tag)}>"
    )
    return coalesce(page[f"{tag}response"][f"{tag}data"], array().cast("array<string>"))


def _parse_records(body: Column, tag: str) -> Column:
    fallback_records = zip_with(
        _extract_data_elements(body, tag),
        _extract_data_elements(body, _STRING_TAG),
        lambda text, tagged: when(tagged.startswith("{"), from_json(text, RECORD_TYPE)),
    )
    return coalesce(
        _parse_records_fast(body, tag), when(is_valid_json(body), fallback_records)
    )


def page_records(body: Column) -> Column:
    """Parse a page's records into string maps, or return null if the body is not valid JSON.

    Valid JSON without the envelope yields an empty array. Non-object elements become null and keep
    their position. Read the maps with :func:`get_record_field` and :func:`get_extra_fields`.
    """
    marked_body = regexp_replace(body, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return _let(marked_body, lambda text: _parse_records(text, tag=""))


def record_count(body: Column) -> Column:
    """Count a page's records, or return null if the body is not valid JSON."""
    return array_size(_parse_records(body, tag=""))


def tagged_records(body: Column) -> Column:
    """Parse a page's records, preserving their JSON types; see :func:`describe_tagged_field`."""
    return _parse_records(body, _STRING_TAG)


def describe_tagged_field(record: Column, key: Column) -> list[Column]:
    """Return the ``field_name`` and ``json_type`` columns for one key of a tagged record."""
    first_character = substring(get_record_field(record, key), 1, 1)
    json_type = when(first_character.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(first_character == character, type_name)
    return [
        substr(key, lit(len(_STRING_TAG) + 1)).alias("field_name"),
        json_type.otherwise("number").alias("json_type"),
    ]


def _unmark_numbers(text: Column) -> Column:
    """Strip number markers from a field value, whether it is a scalar or nested JSON."""
    unmarked = regexp_replace(text, _MARKED_NUMBER, "$1")
    return when(text.contains(_NUMBER_MARKER), unmarked).otherwise(text)


def get_record_field(record: Column, name: Column | str) -> Column:
    """Return a field as a string, or null if missing. For duplicate keys, use the last value."""
    position_from_end = array_position(reverse(map_keys(record)), name).cast("int")
    return _unmark_numbers(get(map_values(record), size(record) - position_from_end))


def get_extra_fields(record: Column, known_fields: Iterable[str]) -> Column:
    """Return a map of the record's fields that are not in ``known_fields``."""
    known_fields = list(known_fields)
    extra_fields = map_filter(record, lambda name, _: ~name.isin(known_fields))
    return transform_values(extra_fields, lambda _, text: _unmark_numbers(text))

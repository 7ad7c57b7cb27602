"""Serialize and parse the JSON payloads of topic records."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from refrain.functions.lists import entries_to_map, evaluate_once

_WRAPPER_KEY = "_"
# Randomized per run so that producers cannot inject it into a payload. Results do not depend on its value.
_SENTINEL = secrets.token_hex(10)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# A cheap precheck for float literals (fraction or exponent), and a pattern that matches each one outside strings.
_FLOAT_PRECHECK_PATTERN = r"[:\[,]\s*+-?\d++[.eE][-+.eE\d]*+\s*+[,\]}]"
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# JSON type by a value's first character, after prefixing strings with "s". Any other character indicates a number.
_TYPES_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def encode_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object. Null fields are written as ``null``, never omitted."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*fields), options)


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse text into a struct with schema ``fields_ddl``, or null unless it is exactly one valid JSON object.

    ``from_json`` ignores trailing content and cannot distinguish ``{}`` from malformed input. The text is therefore
    wrapped in an array between two sentinels, which has exactly these three elements only for one complete value.
    """
    schema = f"{_WRAPPER_KEY} array<struct<{fields_ddl}, {_WRAPPER_KEY} string>>, damage string"
    sentinel_json = f'{{"{_WRAPPER_KEY}":"{_SENTINEL}"}}'
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":[{sentinel_json},'),
        text,
        F.lit(f",{sentinel_json}]}}"),
    )

    def extract_payload(parsed: Column) -> Column:
        items = parsed[_WRAPPER_KEY]
        is_valid = (
            parsed["damage"].isNull()
            & (F.get(items, 0)[_WRAPPER_KEY] == _SENTINEL)
            & (F.get(items, 2)[_WRAPPER_KEY] == _SENTINEL)
        )
        return F.when(is_valid, F.get(items, 1))

    return evaluate_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_payload
    )


def parse_string_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse string fields with ``parse_object``. Non-string values become compact JSON, with numbers kept verbatim.

    Floats are temporarily quoted and tagged with sentinels, as the parser would read them as doubles and lose precision.
    """

    def strip_sentinels(value: Column) -> Column:
        return F.when(
            value.contains(_SENTINEL),
            F.regexp_replace(value, f'"?<{_SENTINEL}|>{_SENTINEL}"?', ""),
        ).otherwise(value)

    def restore_fields(parsed: Column) -> Column:
        return F.when(
            parsed.isNotNull(),
            F.struct(
                *(strip_sentinels(parsed[name]).alias(name) for name in field_names)
            ),
        )

    quoted = F.regexp_replace(
        text, _NEXT_FLOAT_PATTERN, f'$1"<{_SENTINEL}$2>{_SENTINEL}"'
    )
    prepared = F.when(text.rlike(_FLOAT_PRECHECK_PATTERN), quoted).otherwise(text)
    return evaluate_once(
        parse_object(prepared, ", ".join(f"`{name}` string" for name in field_names)),
        restore_fields,
    )


def get_field_types(text: Column | str, expected_fields: Sequence[str] = ()) -> Column:
    """Map each top-level key of a valid JSON object to its JSON type. Duplicate keys use the last value.

    Missing ``expected_fields`` are reported as ``absent``. The parser returns every value as text, so strings are
    first prefixed with a letter to distinguish ``"1"`` from ``1``.
    """

    def make_entry(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("name"), json_type.alias("kind"))

    def to_type_entry(field: Column) -> Column:
        json_type = F.when(field["value"].isNull(), "null")
        for first_char, type_name in _TYPES_BY_FIRST_CHAR.items():
            json_type = json_type.when(field["value"].startswith(first_char), type_name)
        return make_entry(
            F.substr(field["key"], F.lit(2)), json_type.otherwise("number")
        )

    parsed_entries = F.map_entries(
        F.from_json(
            F.regexp_replace(text, _STRING_PATTERN, '"s$1"'), "map<string,string>"
        )
    )
    default_entries = [
        F.array(make_entry(F.lit(name), F.lit("absent"))) for name in expected_fields
    ]
    return entries_to_map(
        F.concat(*default_entries, F.transform(parsed_entries, to_type_entry)),
        "name",
        "kind",
    )

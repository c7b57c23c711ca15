"""Strict parsing of captured JSON payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from daylume.functions.arrays import let
from daylume.functions.text import SPACES

_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
# A quote after a word character always closes a string, so the colon that follows cannot be inside a string literal.
_MEMBER_NUMBER = rf'"(?={SPACES}:{SPACES}[-\d])(?<=\w"){SPACES}:{SPACES}({_JSON_NUMBER})(?={SPACES}[,}}])'
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+")'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}


def parse_json(payload: Column, schema: str) -> Column:
    """Parse a JSON payload with ``schema`` (structs, arrays and strings only). Returns null if it is malformed.

    Unlike plain ``from_json``, this rejects truncated payloads and trailing text, preserves the formatting of numbers
    read as strings (``1.50``), and nulls only the affected field on a type mismatch. For duplicate keys, the last
    value is kept.
    """
    # Wrap the payload in sentinels holding its hash. They enclose a single item only if it is exactly one JSON value.
    sentinel = xxhash64(payload).cast("string")
    quoted = regexp_replace(payload, _MEMBER_NUMBER, '":"$1"')
    wrapped = concat(
        lit('{"items":[{"seal":'),
        sentinel,
        lit("},"),
        quoted,
        lit(',{"seal":'),
        sentinel,
        lit("}]}"),
    )
    item_schema = DataType.fromDDL(schema).add("seal", "string")
    envelope_schema = f"items array<{item_schema.simpleString()}>"

    def unwrap_if_valid(parsed: Column) -> Column:
        before, value, after = (get(parsed["items"], i) for i in range(3))
        return when(
            (before["seal"] == after["seal"]) & (after["seal"] == sentinel),
            value.dropFields("seal"),
        )

    def unwrap_or_reparse(parsed: Column) -> Column:
        # Reparse only corrupt records, one nesting level at a time, to distinguish syntax errors from type mismatches.
        prefixed = regexp_replace(parsed["refused"], f'"{_REST_OF_STRING}', '"~$1')
        reparsed = let(
            _parse_json_by_level(prefixed, DataType.fromDDL(envelope_schema)),
            unwrap_if_valid,
        )
        return when(isnull(parsed["refused"]), unwrap_if_valid(parsed)).otherwise(
            reparsed
        )

    return let(
        from_json(wrapped, f"{envelope_schema}, refused string", _STRICT_JSON_OPTIONS),
        unwrap_or_reparse,
    )


def _parse_json_by_level(text: Column, data_type: DataType) -> Column:
    """Recursively parse JSON text as ``data_type``.

    Every string in the input must be prefixed with ``~``, so that none is mistaken for an array or an object.
    """
    if isinstance(data_type, ArrayType):
        items = from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
        return transform(
            items, lambda item: _parse_json_by_level(item, data_type.elementType)
        )
    if not isinstance(data_type, StructType):
        nested_json = regexp_replace(text, f'"~{_REST_OF_STRING}', '"$1')
        return when(text.startswith("~"), substr(text, lit(2))).otherwise(nested_json)

    def parse_fields(record: Column) -> Column:
        fields = (
            _parse_json_by_level(record[f"~{field.name}"], field.dataType).alias(
                field.name
            )
            for field in data_type
        )
        return when(isnotnull(record) & isnull(record["refused"]), struct(*fields))

    string_schema = ", ".join(f"`~{name}` string" for name in data_type.names)
    return let(
        from_json(text, f"{string_schema}, refused string", _STRICT_JSON_OPTIONS),
        parse_fields,
    )

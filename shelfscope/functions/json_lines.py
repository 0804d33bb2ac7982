"""Strict reading of one JSONL line as a product card, inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_keys,
    octet_length,
    regexp_replace,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from shelfscope.schemas import CARD_SCHEMA, CARD_FIELDS, record

# Older crawls call the name "title".
_LINE_SCHEMA = StructType([*CARD_SCHEMA.fields, StructField("title", StringType())])

_CORRUPT_RECORD_SCHEMA = record(corrupt=StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# All from the end of the last match, strings taken whole, up to a number that is a key's value.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'


def is_blank(line: Column) -> Column:
    """Whether the line is empty or all white space."""
    return ~line.rlike(r"(?U)\S")


def _is_single_array_element(line: Column) -> Column:
    """Whether the line parses as the middle of a JSON array of three objects.

    The line cannot imitate the ends of that array, because they hold its own hash.
    """
    seal = xxhash64(line).cast("string")
    end = concat(lit('{"seal":"'), seal, lit('"}'))
    framed = concat(lit('{"items":['), end, lit(","), line, lit(","), end, lit("]}"))
    schema = StructType(
        [*record(items=ArrayType(record(seal=StringType()))), *_CORRUPT_RECORD_SCHEMA]
    )

    def is_intact(frame: Column) -> Column:
        seals = frame["items"]["seal"]
        is_sealed = (get(seals, 0) == seal) & (get(seals, 2) == seal)
        return frame["corrupt"].isNull() & (size(seals) == 3) & is_sealed

    return exists(array(from_json(framed, schema, _STRICT_JSON_OPTIONS)), is_intact)


def _has_no_trailing_content(line: Column) -> Column:
    """Whether a line that starts with a sound JSON object holds nothing else.

    ``from_json`` stops after the first value and would lose the rest of a line unnoticed. Nothing
    can follow if the line ends at its first closing brace, as nearly all do.
    """
    ends_there = octet_length(substring_index(line, "}", 1)) + 1 == octet_length(line)
    return ends_there | _is_single_array_element(line)


def object_keys(line: Column) -> Column:
    """The top-level keys of a line; null if the line is not exactly one strict JSON object."""
    entries = from_json(line, MapType(StringType(), StringType()), _STRICT_JSON_OPTIONS)
    return when(_has_no_trailing_content(line), map_keys(entries))


def _fields(line: Column) -> Column:
    return from_json(
        line, StructType([*_LINE_SCHEMA, *_CORRUPT_RECORD_SCHEMA]), _STRICT_JSON_OPTIONS
    )


def _restore_nested_fields(quoted: Column, original: Column) -> Column:
    """The fields of the line with quoted numbers, but arrays and objects from the original."""
    fields = (
        when(original[name].rlike(r"^[\[{]"), original[name])
        .otherwise(quoted[name])
        .alias(name)
        for name in (*_LINE_SCHEMA.names, *_CORRUPT_RECORD_SCHEMA.names)
    )
    return when(original.isNotNull(), struct(*fields))


def parse_line(line: Column) -> Column:
    """The line as a struct of text fields, for ``is_valid`` to check.

    Parsing would turn a bare 3.500 into 3.5, so such numbers are first put in quotes.
    """
    quoted = _fields(regexp_replace(line, _NEXT_NUMBER_PATTERN, '$1"$2"'))
    both = zip_with(array(quoted), array(_fields(line)), _restore_nested_fields)[0]
    parsed = when(~line.rlike(r":\s*+[-0-9]"), _fields(line)).when(
        line.like("%{%{%"), both
    )
    return when(_has_no_trailing_content(line), parsed.otherwise(quoted))


def is_valid(parsed: Column) -> Column:
    """Whether a parsed line was exactly one strict JSON object."""
    return parsed.isNotNull() & parsed["corrupt"].isNull()


def card_columns(parsed: Column) -> dict[str, Column]:
    """The eight card fields of a parsed line, with ``title`` standing in for a missing name."""
    columns = {field: parsed[field] for field in CARD_FIELDS}
    return columns | {"name": coalesce(parsed["name"], parsed["title"])}

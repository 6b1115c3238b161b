"""Strict JSON parsing that distinguishes 12.5 from "12.5", regardless of session settings.

Spark's JSON parser returns every value as a plain string. ``json_value`` therefore prefixes each
JSON string with a marker, so that a value's first character identifies its type. The other
functions take these marked values. If an object has duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldmill.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_STRING_MARKER = "s"
_OBJECT_SCHEMA = "map<string, string>"
_TYPES_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def is_complete_json(text: ColumnOrName, opening_bracket: Column | str) -> Column:
    """Check that the text is exactly one JSON value starting with the given bracket. Never null.

    Spark's parser ignores trailing content after the first value, so the text is parsed as the
    first element of an array whose second element must be a sentinel. The sentinel is the text's
    own SHA-256 hash, so the text cannot contain it.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    second_element = F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    matches_sentinel = F.coalesce(second_element == sentinel, F.lit(False))
    return (
        F.regexp_extract(text, r"\A\s*(.?)", 1).eqNullSafe(opening_bracket)
        & matches_sentinel
    )


def json_value(text: ColumnOrName) -> Column:
    """Prefix every string in a complete JSON array or object with the string marker."""
    return F.regexp_replace(
        F.ltrim(text, F.lit(" \t\r\n")),
        f'"{_STRING_CONTENT_PATTERN}"',
        f'"{_STRING_MARKER}$1"',
    )


def json_arrays(value: ColumnOrName) -> Column:
    """Parse the nested arrays in a JSON array, dropping all other elements."""
    return _parse_elements(value, "[", "array<string>")


def json_objects(value: ColumnOrName) -> Column:
    """Parse the objects in a JSON array as maps, dropping all other elements."""
    return _parse_elements(value, "{", _OBJECT_SCHEMA)


def json_object(value: ColumnOrName) -> Column:
    """Parse a JSON object as a map."""
    return F.from_json(value, _OBJECT_SCHEMA)


def json_members(map_col: ColumnOrName) -> dict[str, Column]:
    """Return the ``keys`` and ``values`` arrays of a parsed JSON object, in reverse order."""
    keys = F.transform(F.map_keys(map_col), lambda key: F.substr(key, F.lit(2)))
    return {"keys": F.reverse(keys), "values": F.reverse(F.map_values(map_col))}


def member_value(key: str) -> Column:
    """Look up a key in the ``json_members`` columns; a duplicate key resolves to its last value."""
    return F.get("values", F.array_position("keys", key).cast("int") - 1)


def json_number(value: ColumnOrName) -> Column:
    """Cast a JSON number to double; quoted numbers and booleans return null."""
    return as_column(value).try_cast("double")


def json_text(value: ColumnOrName) -> Column:
    """Return a string's content, or any other value as JSON text; a JSON null returns null."""
    unmarked = F.regexp_replace(
        value, f'"{_STRING_MARKER}{_STRING_CONTENT_PATTERN}"', '"$1"'
    )
    return F.when(
        as_column(value).startswith(_STRING_MARKER), F.substr(value, F.lit(2))
    ).otherwise(unmarked)


def json_type(value: ColumnOrName) -> Column:
    """Return a value's JSON type: null, boolean, number, string, array or object."""
    type_expr = F.when(as_column(value).isNull(), "null")
    for prefix, type_name in _TYPES_BY_PREFIX.items():
        type_expr = type_expr.when(as_column(value).startswith(prefix), type_name)
    return type_expr.otherwise("number")


def _parse_elements(value: ColumnOrName, prefix: str, schema: str) -> Column:
    """Parse a homogeneous array in one pass, falling back to per-element parsing otherwise."""
    matching = F.filter(
        F.from_json(value, "array<string>"), lambda text: text.startswith(prefix)
    )
    fallback = F.transform(matching, lambda text: F.from_json(text, schema))
    return F.array_compact(F.coalesce(F.from_json(value, f"array<{schema}>"), fallback))

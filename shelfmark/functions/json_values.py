"""JSON parsing that preserves the type and original representation of every value.

Validation and raw storage need details that Spark's JSON readers discard. In string columns, ``5`` and
``"5"`` are indistinguishable and ``11906000.5`` becomes ``1.19060005E7``; VARIANT turns ``5.0`` into ``5``.
To avoid this, :func:`parse_object` first encodes every number and string as a string with a colon type marker::

    {"id": 7.50, "name": "x"}    ->    {":id": "7.50:", ":name": ":x"}

``from_json`` can then parse the document losslessly. The resulting *encoded values* are plain string
columns whose first character identifies their type: ``:x`` is a string, ``7.50:`` a number, ``true``
and ``false`` are booleans, and ``{`` and ``[`` start encoded objects and arrays. JSON null and missing
members are SQL null. The other functions in this module operate on these encoded values.
"""

import operator
from collections.abc import Iterable
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from shelfmark.functions.times import parse_instant
from shelfmark.schemas import STRING, struct_of

_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_OR_NUMBER = rf'"({_STRING_BODY_PATTERN})"|([-\d][-+.\deE]*+)'
_MARKED_STRING_OR_NUMBER = rf'("):({_STRING_BODY_PATTERN}")|"([^":]*+):"'
_NUMBER_OR_NUMERIC_STRING = r"\A(?:[-\d]|:[+-]?\d+(?:\.\d+)?\z)"
_TYPE_PREFIXES = {
    "string": ":",
    "integer": r"-?\d+:",
    "number": r"[-\d]",
    "boolean": "true|false",
    "array": r"\[",
    "object": r"\{",
}
# Spark cannot handle values nested much deeper than this, and the limit is not configurable.
MAX_DEPTH = 990
_UNLIMITED = str(2**31 - 1)
NO_SIZE_LIMITS = {
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **NO_SIZE_LIMITS,
}
_OVERLONG_NAME = r'"[^"\\\x00-\x1F]{10000,}+"(?=\s*:)'
# The sentinel key is random so that input documents cannot spoof it.
_SENTINEL_KEY = uuid4().hex
_SENTINEL_SUFFIX = f',{{"{_SENTINEL_KEY}":1}}]'


def is_single_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one standard JSON object. Never returns null.

    Numbers and strings may have any length. A valid object that exceeds Spark's nesting depth or key
    length limit fails the job instead of being reported as malformed. Only inputs that fail the first
    check are parsed a second time to detect this case.
    """
    message = F.concat(
        F.lit("valid JSON is nested too deeply or has an overlong name: "),
        F.left(text, F.lit(200)),
    )
    # from_json ignores content after the first value, so wrap the text in an array that ends with a sentinel.
    array_json = F.concat(F.lit("["), text, F.lit(_SENTINEL_SUFFIX))
    return (
        F.when(_is_pair_of_objects(array_json, str(MAX_DEPTH)), True)
        .when(
            _is_pair_of_objects(
                F.regexp_replace(array_json, _OVERLONG_NAME, '""'), _UNLIMITED
            ),
            F.raise_error(message),
        )
        .otherwise(False)
    )


def _is_pair_of_objects(array_json: Column, max_depth: str) -> Column:
    objects = F.from_json(
        array_json,
        f"array<struct<`{_SENTINEL_KEY}`: int>>",
        {**_STRICT_JSON_OPTIONS, "maxNestingDepth": max_depth},
    )
    return F.to_json(objects).eqNullSafe("[{}" + _SENTINEL_SUFFIX)


def parse_object(text: Column | str) -> Column:
    """Convert JSON text to an encoded value. Returns null unless the text is exactly one object."""
    return F.when(is_single_json_object(text), parse_trusted(text))


def parse_trusted(text: Column | str) -> Column:
    """Convert text known to be a single JSON object to an encoded value, skipping validation."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, '"$2:$1"')


def members(
    value: Column | str, names: Iterable[str] = (), arrays: Iterable[str] = ()
) -> Column:
    """Extract an object's members into a struct in one pass. Non-objects have no members.

    Members in ``names`` are returned as encoded values. Members in ``arrays`` are returned as arrays
    of encoded values, or as null if they are not arrays.
    """
    field_types = {
        **dict.fromkeys(names, STRING),
        **dict.fromkeys(arrays, ArrayType(STRING)),
    }
    encoded_schema = struct_of(
        **{f":{name}": data_type for name, data_type in field_types.items()}
    )
    return F.from_json(value, encoded_schema, NO_SIZE_LIMITS).cast(
        struct_of(**field_types)
    )


def member(value: Column | str, name: str) -> Column:
    return members(value, [name])[name]


def array_member(value: Column | str, name: str) -> Column:
    return members(value, arrays=[name])[name]


def get_member_by_name(value: Column | str, name: Column) -> Column:
    """Look up a member using the key in the ``name`` column."""
    return F.try_element_at(_as_map(value), F.concat(F.lit(":"), name))


def member_names(value: Column | str) -> Column:
    """Return an object's distinct keys, including those with null values, or null for non-objects."""
    return F.transform(
        F.array_distinct(F.json_object_keys(value)), _strip_string_marker
    )


def has_member(value: Column | str, name: str) -> Column:
    """Check whether the value is an object with this key, even if it maps to null. Never returns null."""
    return F.array_contains(F.json_object_keys(value), f":{name}").eqNullSafe(True)


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_string(value: Column) -> Column:
    return value.startswith(":")


def has_type(value: Column, *types: str) -> Column:
    """Check whether the value has one of these JSON types. ``5`` is an integer; ``5.0`` is only a number."""
    return value.rlike(rf"\A(?:{'|'.join(_TYPE_PREFIXES[name] for name in types)})")


def as_text(value: Column) -> Column:
    """Return a string's content, or the JSON text of any other type. Number formatting is preserved."""
    return F.when(is_string(value), _strip_string_marker(value)).otherwise(
        _strip_type_markers(value)
    )


def as_scalar_text(value: Column) -> Column:
    """Like :func:`as_text`, but returns null for arrays and objects."""
    is_container = is_object(value) | value.startswith("[")
    return F.when(is_string(value), _strip_string_marker(value)).when(
        ~is_container, _strip_number_marker(value)
    )


def as_json(value: Column) -> Column:
    """Serialize an encoded value back to JSON text. Never returns SQL null."""
    quoted = F.btrim(F.to_json(F.array(_strip_string_marker(value))), F.lit("[]"))
    return (
        F.when(value.isNull(), "null")
        .when(is_string(value), quoted)
        .otherwise(_strip_type_markers(value))
    )


def as_number(value: Column) -> Column:
    """Cast a number or numeric string to double. Returns infinity on overflow and null for other input."""
    return F.when(
        value.rlike(_NUMBER_OR_NUMERIC_STRING), _strip_number_marker(value)
    ).try_cast("double")


def as_double(value: Column) -> Column:
    """Like :func:`as_number`, but returns null on overflow."""
    number = as_number(value)
    return F.when(F.abs(number) < float("inf"), number)


def as_integer(value: Column, kind: DataType | str = "bigint") -> Column:
    """Truncate a number or numeric string toward zero. Returns null on overflow or for other input."""
    digits = _strip_number_marker(value)
    has_exponent = value.contains("e") | value.contains("E")
    truncated = F.when(has_exponent, digits.try_cast("double").try_cast(kind))
    truncated = truncated.otherwise(F.substring_index(digits, ".", 1).try_cast(kind))
    return F.when(value.rlike(_NUMBER_OR_NUMERIC_STRING), truncated)


def as_instant(value: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp. Returns null for other input."""
    return parse_instant(_strip_string_marker(value))


def with_members(value: Column, replacements: dict[str, Column]) -> Column:
    """Add or replace members of a nested object and return it as JSON text. Non-objects are treated as empty."""
    encoded_keys = [f":{name}" for name in replacements]
    entries = F.map_entries(_as_map(value))
    unchanged_entries = F.transform(
        F.filter(entries, lambda entry: ~entry["key"].isin(encoded_keys)),
        lambda entry: F.concat_ws(":", as_json(entry["key"]), as_json(entry["value"])),
    )
    # Fast path: most objects contain none of these keys, so their text can be reused without parsing.
    may_contain_key = reduce(
        operator.or_, (value.contains(f'"{name}"') for name in encoded_keys)
    )
    object_body = F.substr(value, F.lit(2), F.length(value) - 2)
    unchanged_json = F.when(may_contain_key, F.array_join(unchanged_entries, ","))
    unchanged_json = unchanged_json.when(
        is_object(value), _strip_nested_type_markers(object_body)
    )
    replacement_struct = F.struct(
        *(column.alias(name) for name, column in replacements.items())
    )
    replacement_json = F.substr(
        F.to_json(replacement_struct, {"ignoreNullFields": "false"}), F.lit(2)
    )
    return F.concat(
        F.lit("{"),
        F.ltrim(F.concat_ws(",", unchanged_json, replacement_json), F.lit(",")),
    )


def _as_map(value: Column | str) -> Column:
    return F.from_json(value, "map<string,string>", NO_SIZE_LIMITS)


def _strip_string_marker(value: Column) -> Column:
    return F.substr(value, F.lit(2))


def _strip_number_marker(value: Column) -> Column:
    return F.btrim(value, F.lit(":"))


def _strip_type_markers(value: Column) -> Column:
    return F.when(value.endswith(":"), _strip_number_marker(value)).otherwise(
        _strip_nested_type_markers(value)
    )


def _strip_nested_type_markers(container: Column) -> Column:
    return F.regexp_replace(container, _MARKED_STRING_OR_NUMBER, "$1$2$3")

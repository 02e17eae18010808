"""Strict JSON parsing against a declared schema.

``from_json`` alone is too permissive for raw data: it ignores text after the first value, accepts
an array where an object is expected and coerces numbers to strings. Here a document is valid only
if it is exactly one complete value, and a field only if it has the declared JSON type.

Both checks rely on *marking* the text by inserting a space after every double quote. Valid JSON
stays valid, but strings and keys, and nothing else, now start with a space. A field parsed as a
string therefore still reveals its JSON type, and no input can forge the unmarked sentinel that is
appended to verify that the parser consumed the whole document. Fields outside the schema are
checked for syntax only. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from starassay.functions.times import parse_iso_timestamp

# Declares a field that may hold any value. It is returned as compact JSON text.
ANY_JSON = VariantType()

_UNLIMITED = 2**31 - 1
_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}',
    'columnNameOfCorruptRecord', 'error')"""


def with_json_object(
    df: DataFrame,
    json_expr: str,
    schema: StructType,
    output_col: str,
    exact_numbers: bool = False,
) -> DataFrame:
    """Parse a JSON object into the ``schema`` struct column ``output_col``, or null if invalid.

    With ``exact_numbers``, numbers inside an ``ANY_JSON`` field keep their original precision and
    formatting. Otherwise the parser reserializes fractional numbers as doubles.
    """
    schema_ddl = f"STRUCT<{_string_fields_ddl(schema.names)}, `end`: STRING>"
    marked = (
        _quote_numbers(_mark_strings(json_expr))
        if exact_numbers
        else _mark_strings(json_expr)
    )
    parsed = _parse_single_value(
        marked, schema_ddl, ending='{"end":1}', is_ending="last.`end` = '1'"
    )
    decoded = _decode_object("object", schema, exact_numbers)
    return _with_pushdown_barrier(df, output_col, _let(parsed, "object", decoded))


def with_json_array(df: DataFrame, json_expr: str, output_col: str) -> DataFrame:
    """Parse a JSON array into ``output_col``, one JSON string per element, or null if invalid."""
    parsed = _parse_single_value(
        _mark_strings(json_expr),
        "ARRAY<STRING>",
        '["end"]',
        is_ending="last = array('end')",
    )
    elements = f"transform({parsed}, element -> coalesce({_decode('element', ANY_JSON)}, 'null'))"
    return _with_pushdown_barrier(df, output_col, elements)


def _parse_single_value(
    marked: str, schema_ddl: str, ending: str, is_ending: str
) -> str:
    """Parse ``marked`` as ``schema_ddl``, or null unless it is exactly one JSON value.

    The text is wrapped in an array with the sentinel ``ending``, which must parse as the second
    and final element.
    """
    wrapped = f"""concat('{{"items":[', {marked}, ',{ending}]}}')"""
    parsed = (
        f"from_json({wrapped}, 'items ARRAY<{schema_ddl}>, error STRING', {_OPTIONS})"
    )
    has_sentinel = _let("get(list.items, 1)", "last", is_ending)
    is_valid = f"list.error IS NULL AND size(list.items) = 2 AND {has_sentinel}"
    return _let(parsed, "list", f"IF({is_valid}, get(list.items, 0), NULL)")


def _mark_strings(json_expr: str) -> str:
    """Insert a space after every double quote, normalizing Unicode-escaped quotes first."""
    unicode_quote_pattern = r"(?<!\\)((?:\\\\)*+\\)u0022"
    replaced = f"""regexp_replace(raw, r'{unicode_quote_pattern}', '$1"')"""
    normalized = _let(json_expr, "raw", f"IF(contains(raw, 'u0022'), {replaced}, raw)")
    return f"""replace({normalized}, '"', '" ')"""


def _quote_numbers(marked: str) -> str:
    """Convert numbers that the parser would reformat into strings without the marker space.

    Each match resumes where the previous one ended, skipping whole strings and other text. A number
    is quoted only before a comma or closing bracket, where quoting cannot affect JSON validity.
    """
    string = r'"(?:[^"\\]++|\\.)*+"'
    number = r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
    pattern = rf"""\G((?:[^"\d-]++|{string}|(?!{number})[\d.eE+-]++)*+)({number})"""
    return f"""regexp_replace({marked}, r'{pattern}', '$1"$2"')"""


def _decode(value: str, data_type: DataType, numbers_quoted: bool = False) -> str:
    """Decode the text of a marked value as ``data_type``, or null on a JSON type mismatch."""
    is_string = f"startswith({value}, ' ')"
    unmarked = f"""replace({value}, '" ', '"')"""
    match data_type:
        case StringType():
            return f"IF({is_string}, substr({unmarked}, 2), NULL)"
        case TimestampNTZType():
            return parse_iso_timestamp(_decode(value, StringType()))
        case LongType():
            return f"IF({is_string}, NULL, try_cast({value} AS BIGINT))"
        case BooleanType():
            return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case StructType():
            object_json = f"IF(startswith({value}, '{{'), {value}, NULL)"
            parsed = f"from_json({object_json}, 'STRUCT<{_string_fields_ddl(data_type.names)}>', {_OPTIONS})"
            return _let(
                parsed, "nested", _decode_object("nested", data_type, numbers_quoted)
            )
        case VariantType():
            quoted = f"btrim(to_json(array(substr({unmarked}, 2))), '[]')"
            if numbers_quoted:
                restored = (
                    rf"""regexp_replace({value}, r'"([\d-][\d.eE+-]*+)"', '$1')"""
                )
                unmarked = f"""replace({restored}, '" ', '"')"""
            return f"IF({is_string}, {quoted}, {unmarked})"
    raise TypeError(f"no JSON value is read as {data_type}")


def _decode_object(parsed: str, schema: StructType, numbers_quoted: bool) -> str:
    fields = [
        f"{_decode(f'{parsed}.` {field.name}`', field.dataType, numbers_quoted)} AS `{field.name}`"
        for field in schema
    ]
    return f"IF({parsed} IS NULL, NULL, struct({', '.join(fields)}))"


def _string_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"` {name}`: STRING" for name in names)


def _let(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` in the SQL expression ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_pushdown_barrier(df: DataFrame, output_col: str, expr: str) -> DataFrame:
    """Add a column via a generator, so predicate pushdown doesn't repeat the parsing per filter."""
    return df.selectExpr("*", f"explode(array({expr})) AS {output_col}")

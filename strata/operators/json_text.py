"""Strict JSON parsing that returns partial results for records with type mismatches.

``from_json`` stops after the first value and ignores whatever follows it. To detect trailing content
in the same pass, a sentinel is inserted before the closing bracket: the parser reaches it only if
that bracket closes the first value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from strata.schemas import TEXT, record

_MARK, _FAULT = "_end_mark", "_parse_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FAULT,
}
_JSON_SPACE = " \t\r\n"
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_LIKE_OBJECT = r'"(\{|\\u007[bB])'

# Matches a valid string, or a number guaranteed to fit in 64 bits, directly after a field name.
_VALID_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_SHORT_NUMBER = r"-?(?:0|[1-9]\d{0,17})(?:(?<point>\.)\d++)?(?!\d)"
_FIELD_VALUE = rf'":(?<=\w":) ?(?:(?<quote>"){_VALID_CHARACTERS}"|{_SHORT_NUMBER})'

# Captures everything up to the next unquoted number with a fraction or an exponent, and then that number.
_NEXT_FRACTION = rf'\G((?:[^"\d-]++|{_STRING_TOKEN}|-?\d++(?![.eE]))*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def read_json(text: Column, schema: DataType | str) -> Column:
    """Parse ``text`` with ``from_json``, disabling Spark's non-standard JSON extensions."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def normalize_json_values(text: Column) -> Column:
    """Replace JSON field values with the placeholder ``"10"``, ``10`` or ``1.0``, according to their type.

    Field names, types and syntax errors are preserved, so records that differ only in values become identical.
    """
    return F.regexp_replace(text, _FIELD_VALUE, '":${quote}1${point}0${quote}')


def parse_objects(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``, which is null unless it is exactly one JSON object.

    A field or array element of the wrong type becomes null without affecting the rest of the record. Valid
    records are parsed once; only the others go through the slower fallback.
    """
    with_sentinel = _append_sentinel(text, f'"{_MARK}":', "}")
    fast_schema = StructType([*schema, *record(**{_MARK: TEXT, _FAULT: TEXT})])
    fast_result = F.col("_quick")
    is_valid = fast_result[_FAULT].isNull() & (
        fast_result[_MARK] == _make_sentinel(text)
    )
    parsed = F.when(is_valid, fast_result.dropFields(_MARK, _FAULT)).when(
        _is_single_object(text), _read_by_element(text, schema)
    )
    return (
        df.withColumn("_quick", read_json(with_sentinel, fast_schema))
        .withColumn(output_col, parsed)
        .drop("_quick")
    )


def split_arrays(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Split ``text`` into single-line JSON elements in ``output_col``; null unless it is exactly one JSON array.

    Numeric precision is preserved. The parser would round decimals to doubles, so they are wrapped as tagged strings.
    """
    body = F.col("_body")
    values = F.col("_values")
    number_tag = F.col("_shield")
    tagged_text = F.regexp_replace(
        text, _NEXT_FRACTION, F.format_string('$1{"%s":"$2"}', number_tag)
    )
    elements = F.slice(values, 1, F.size(values) - 1)
    only_objects = F.forall(
        elements, lambda value: value.startswith("{")
    ) & ~body.rlike(_STRING_LIKE_OBJECT)
    lines = F.when(
        F.try_element_at(values, F.lit(-1)) == _make_sentinel(body),
        F.when(only_objects, elements).otherwise(_requote(elements, body)),
    ).when(body.rlike(rf"\A\[[{_JSON_SPACE}]*\]\z"), F.array())
    tagged_number_pattern = F.concat(F.lit(r'\{"'), number_tag, F.lit(r'":"([^"]+)"\}'))
    return (
        df.withColumn("_shield", _make_sentinel(text))
        .withColumn("_body", F.btrim(tagged_text, F.lit(_JSON_SPACE)))
        .withColumn(
            "_values", read_json(_append_sentinel(body, "", "]"), ArrayType(TEXT))
        )
        .withColumn(
            output_col,
            F.transform(
                lines, lambda line: F.regexp_replace(line, tagged_number_pattern, "$1")
            ),
        )
        .drop("_shield", "_body", "_values")
    )


def _make_sentinel(text: Column) -> Column:
    """Derive a sentinel from the hash of ``text``, so the input cannot easily be crafted to contain it."""
    return F.xxhash64(text).cast("string")


def _append_sentinel(text: Column, prefix: str, bracket: str) -> Column:
    """Append the sentinel as the last member of ``text``; return null if it does not end with ``bracket``."""
    body = F.left(text, F.length(text) - 1)
    return F.when(
        text.endswith(bracket),
        F.concat(body, F.lit(f",{prefix}"), _make_sentinel(text), F.lit(bracket)),
    )


def _is_single_object(text: Column) -> Column:
    values = read_json(
        F.concat(F.lit("["), text, F.lit(","), _make_sentinel(text), F.lit("]")),
        ArrayType(TEXT),
    )
    return F.btrim(text, F.lit(_JSON_SPACE)).startswith("{") & (
        F.get(values, 1) == _make_sentinel(text)
    )


def _read_by_element(text: Column, schema: StructType) -> Column:
    """Parse an object, reading struct arrays element by element so one bad element does not null the array."""
    arrays = {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    raw_schema = record(
        **{
            field.name: ArrayType(TEXT) if field.name in arrays else field.dataType
            for field in schema
        }
    )
    parsed = read_json(text, raw_schema)
    masked = read_json(F.regexp_replace(text, _STRING_LIKE_OBJECT, '"'), raw_schema)
    for name, element_type in arrays.items():
        parsed = parsed.withField(
            name, _read_objects(parsed[name], masked[name], element_type)
        )
    return parsed


def _read_objects(values: Column, masked_values: Column, schema: StructType) -> Column:
    return F.zip_with(
        values,
        masked_values,
        lambda raw, masked: F.when(masked.startswith("{"), read_json(raw, schema)),
    )


def _requote(elements: Column, body: Column) -> Column:
    """Serialize strings and nulls, which the parser returns as plain values, back to JSON."""
    masked_values = read_json(
        F.regexp_replace(body, _STRING_TOKEN, '""'), ArrayType(TEXT)
    )

    def serialize_element(value: Column, masked: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
        return (
            F.when(value.isNull(), "null").when(masked == "", quoted).otherwise(value)
        )

    return F.zip_with(elements, masked_values, serialize_element)

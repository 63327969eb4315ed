"""Test Spark's JSON parsing against Python's on random and malformed input. All test data is synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from strata.operators.json_text import (
    parse_objects,
    normalize_json_values,
    split_arrays,
)
from strata.schemas import RAW_SCHEMAS, ENTITIES, INTEGER, TEXT
from tests.support import coerce_to_type

HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
TEXTS = st.text('a7{}[]",:\\\n é😀', max_size=6) | st.sampled_from(
    ['{"productId": 1}', "NaN", "7", "null"]
)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats(-1e30, 1e30)
    | TEXTS
)
JSON_VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(TEXTS, inner, max_size=2),
)


def roughly(kind):
    """Return a strategy for JSON values that may only partially conform to the given Spark data type."""
    if isinstance(kind, StructType):
        fields = {field.name: roughly(field.dataType) for field in kind}
        return (
            st.fixed_dictionaries(fields, optional={"extra": JSON_VALUES}) | JSON_VALUES
        )
    if isinstance(kind, ArrayType):
        return st.lists(roughly(kind.elementType), max_size=3) | JSON_VALUES
    return (
        st.none() | TEXTS | st.integers(0, 999)
        if kind == TEXT
        else st.integers(0, 9) | JSON_VALUES
    )


@st.composite
def written(draw, values):
    """Draw a value and serialize it as JSON, optionally truncating it or appending trailing characters."""
    text = json.dumps(
        draw(values),
        ensure_ascii=draw(st.booleans()),
        indent=draw(st.sampled_from([None, 1])),
    )
    truncated = text[: draw(st.integers(0, len(text)))]
    suffix = draw(st.sampled_from([" ", "}", "]", ",1]", ", {}", text, " x"]))
    return draw(
        st.sampled_from(
            [text, text, text, truncated, text + suffix, truncated + suffix]
        )
    )


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.mark.parametrize("entity", ENTITIES)
@HYPOTHESIS_SETTINGS
@given(data=st.data())
def test_parse_objects_preserves_well_typed_fields(spark, entity, data):
    schema = RAW_SCHEMAS[entity]
    texts = data.draw(st.lists(written(roughly(schema)), min_size=60, max_size=60))
    parsed_df = parse_objects(
        spark.createDataFrame(zip(texts), "text string"),
        F.col("text"),
        schema,
        "record",
    )
    for row in parsed_df.collect():
        assert row.asDict(recursive=True)["record"] == coerce_to_type(
            try_parse_json(row.text), schema
        ), row.text


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        written(st.lists(JSON_VALUES, max_size=4) | JSON_VALUES),
        min_size=100,
        max_size=100,
    )
)
def test_split_arrays_preserves_elements_as_single_line_json(spark, texts):
    split_df = split_arrays(
        spark.createDataFrame(zip(texts), "text string"), F.col("text"), "lines"
    )
    for text, lines in split_df.collect():
        elements = try_parse_json(text)
        if isinstance(elements, list):
            assert repr([json.loads(line) for line in lines]) == repr(elements), text
            assert not any("\n" in line for line in lines)
        else:
            assert lines is None, text


def types_in(value):
    if isinstance(value, dict):
        return {name: types_in(field) for name, field in value.items()}
    if isinstance(value, list):
        return list(map(types_in, value))
    return type(value), coerce_to_type(value, INTEGER) is None


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        written(st.one_of(*map(roughly, RAW_SCHEMAS.values()))),
        min_size=60,
        max_size=60,
    )
)
def test_normalization_preserves_field_names_types_and_syntax_errors(spark, texts):
    edge_cases = [
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": "\\x"}',
        '{"a": "\t"}',
        '{"a\\": 12": 1e5}',
        '{"a": ["b", ": 5"]}',
    ]
    normalized_df = spark.createDataFrame(
        zip(texts + edge_cases), "text string"
    ).select("text", normalize_json_values(F.col("text")))
    for text, normalized_text in normalized_df.collect():
        assert types_in(try_parse_json(normalized_text)) == types_in(
            try_parse_json(text)
        ), text


def test_records_differing_only_in_values_normalize_identically(spark):
    texts = [
        '{"id": 1, "title": "a\\n\\u00e9", "price": 0.25}',
        '{"id":-77, "title":"", "price":19.9}',
    ]
    normalized_rows = (
        spark.createDataFrame(zip(texts), "text string")
        .select(normalize_json_values(F.col("text")))
        .collect()
    )
    assert normalized_rows == [('{"id":10, "title":"10", "price":1.0}',)] * 2


def test_non_standard_json_parses_to_null(spark):
    texts = [
        "{'id': 1}",
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": 1,}',
        "{id: 1}",
        '{"id": 1 /* one */}',
    ]
    texts.append('{"date": "a\tb"}')
    parsed_df = parse_objects(
        spark.createDataFrame(zip(texts), "text string"),
        F.col("text"),
        RAW_SCHEMAS["orders"],
        "record",
    )
    assert parsed_df.filter(F.isnotnull("record")).collect() == []

"""Detect schema drift between landed records and the declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from strata.concurrency import repartition_small_scan
from strata.operators.json_text import parse_objects, read_json, normalize_json_values
from strata.schemas import RAW_SCHEMAS, ENTITIES, TEXT
from strata.sources.datasets import read_landed


def detect_schema_drift(landed: DataFrame, schema: StructType) -> DataFrame:
    """Count records per file, field and issue: "undeclared", "absent", "null" or "wrong_type".

    Millions of records share only a few JSON shapes, so records are grouped by shape before inspection. Each shape
    is parsed both as bronze parses it and as a map of strings. A field with a string value but no typed value has
    the wrong type, which keeps the report consistent with the load.
    """
    shape_counts = landed.groupBy(
        "source_file", normalize_json_values(F.col("raw_line")).alias("shape")
    ).count()
    issues = _find_schema_issues(F.col("shape"), F.col("record"), schema, prefix="")
    return (
        parse_objects(shape_counts, F.col("shape"), schema, "record")
        .select("source_file", "count", F.inline(F.array_distinct(issues)))
        .groupBy("source_file", "field_path", "issue")
        .agg(F.sum("count").alias("records"))
    )


def _find_schema_issues(
    raw_json: Column, parsed: Column, data_type: DataType, prefix: str
) -> Column:
    """Return the (field_path, issue) pairs in a JSON object or array; empty if the value is not a ``data_type``."""
    if isinstance(data_type, ArrayType):
        raw_elements = read_json(raw_json, ArrayType(TEXT))
        issue_arrays = F.zip_with(
            raw_elements,
            parsed,
            lambda raw, element: _find_schema_issues(
                raw, element, data_type.elementType, prefix
            ),
        )
    else:
        # Wrap the map in a single-element array so it is parsed once, however often it is referenced.
        wrapped_fields = F.array(read_json(raw_json, MapType(TEXT, TEXT)))
        issue_arrays = F.transform(
            wrapped_fields,
            lambda fields: _find_field_issues(fields, parsed, data_type, prefix),
        )
    return F.when(parsed.isNotNull(), F.flatten(issue_arrays)).otherwise(F.array())


def _find_field_issues(
    fields: Column, parsed: Column, schema: StructType, prefix: str
) -> Column:
    def classify_issue(name: Column) -> Column:
        issue = (
            F.when(~name.isin(schema.names), "undeclared")
            .when(~F.map_contains_key(fields, name), "absent")
            .when(fields[name].isNull(), "null")
            .otherwise("wrong_type")
        )
        return F.struct(
            F.concat(F.lit(prefix), name).alias("field_path"), issue.alias("issue")
        )

    # Any declared or present field without a parsed value has an issue.
    all_names = F.array_union(F.lit(schema.names), F.map_keys(fields))
    parsed_names = F.array(
        *(F.when(F.isnotnull(parsed[name]), name) for name in schema.names)
    )
    nested_issues = [
        _find_schema_issues(
            fields[field.name],
            parsed[field.name],
            field.dataType,
            f"{prefix}{field.name}.",
        )
        for field in schema
        if isinstance(field.dataType, (StructType, ArrayType))
    ]
    return F.concat(
        F.transform(F.array_except(all_names, parsed_names), classify_issue),
        *nested_issues,
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that the declared schemas drop or parse as null, per entity and landed file."""

    def detect_entity_drift(entity: str) -> DataFrame:
        landed = repartition_small_scan(
            read_landed(spark, data_dir, entity), "record_no"
        )
        return detect_schema_drift(landed, RAW_SCHEMAS[entity]).select(
            F.lit(entity).alias("entity"), "*"
        )

    return reduce(DataFrame.union, map(detect_entity_drift, ENTITIES))

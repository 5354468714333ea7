"""Strict JSON parsing that runs once per record, in batch or streaming queries.

Spark's parsers stop at the end of the first value and ignore whatever follows it. To detect such
trailing text, both parsers here append a sentinel and check that it was parsed.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline_outer,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from footing.functions.text import utf8_text

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_doubt",
}

# Randomized so that a producer cannot spoof the sentinel by placing it before trailing text.
_END_SENTINEL = f"_end{uuid.uuid4().hex[:12]}"

# Insert the sentinel as an extra field before the closing brace.
_OBJECT_WITH_SENTINEL_SQL = f"""
    if(endswith(_text, '}}'),
       concat(string(substring(binary(_text), 1, octet_length(_text) - 1)), ',"{_END_SENTINEL}":true}}'),
       _text)
"""

# Wrap the text in a JSON array with the sentinel as its second element.
_ARRAY_WITH_SENTINEL_SQL = (
    f"""try_parse_json(concat('[', _text, ',"{_END_SENTINEL}"]'))"""
)
_STARTS_WITH_BRACE_SQL = r"startswith(trim(LEADING ' \t\r\n' FROM _text), '{')"
_SENTINEL_PARSED_SQL = (
    f"try_variant_get({{marked_list}}, '$[1]', 'string') = '{_END_SENTINEL}'"
)

# Variant types accepted for each declared field type. String fields accept any type.
_ACCEPTED_TYPES = {
    "boolean": "^BOOLEAN",
    "bigint": "^BIGINT",
    "float": "^(BIGINT|DECIMAL|DOUBLE)",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def with_record_text(records: DataFrame) -> DataFrame:
    """Add each record's ``key`` and ``value`` as strings, null if they are not valid UTF-8."""
    return records.withColumns(
        {"key": utf8_text(col("record_key")), "value": utf8_text(col("record_value"))}
    )


def with_json_object(
    rows: DataFrame, output_col: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct ``output_col``, null unless it is exactly one JSON object.

    A field whose type does not match ``schema_ddl`` becomes null without affecting other fields.
    ``from_json`` reports type mismatches the same way as syntax errors within a field, so the few
    records it flags as corrupt are parsed again to validate their syntax. It also discards an
    entire array at the first mistyped element. The second parse recovers the array, with nulls in
    place of the mistyped elements.
    """
    parsed = from_json(
        expr(_OBJECT_WITH_SENTINEL_SQL),
        f"{schema_ddl}, {_END_SENTINEL} boolean, _doubt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_object = expr(
        f"(_parsed.{_END_SENTINEL} IS TRUE AND _parsed._doubt IS NULL)"
        f" OR ({_STARTS_WITH_BRACE_SQL} AND {_SENTINEL_PARSED_SQL.format(marked_list=_ARRAY_WITH_SENTINEL_SQL)})"
    )
    schema = StructType.fromDDL(schema_ddl)
    value = col("_parsed").dropFields(_END_SENTINEL, "_doubt")
    if any(isinstance(field.dataType, ArrayType) for field in schema):
        reparsed = array(try_parse_json("_text"))
        recovered = transform(reparsed, lambda variant: _cast_variant(variant, schema))[
            0
        ]
        value = coalesce(when(col("_parsed._doubt").isNotNull(), recovered), value)
    return (
        rows.withColumn("_text", text)
        .withColumn("_parsed", parsed)
        .withColumn(output_col, when(is_valid_object, value))
        .drop("_text", "_parsed")
    )


def parse_json_objects(rows: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Keep rows whose ``text`` is exactly one JSON object, parsed as the variant ``output_col``."""
    candidates = with_pushdown_barrier(rows, _text=text).filter(_STARTS_WITH_BRACE_SQL)
    return (
        with_pushdown_barrier(candidates, _list=expr(_ARRAY_WITH_SENTINEL_SQL))
        .filter(_SENTINEL_PARSED_SQL.format(marked_list="_list"))
        .withColumn(output_col, variant_get("_list", "$[0]", "variant"))
        .drop("_text", "_list")
    )


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    repeats the whole JSON parse for every predicate and join key. It cannot push one below
    a generator, so the columns are produced by a single-row generator.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline_outer(array(row)))


def _cast_variant(variant: Column, data_type: DataType) -> Column:
    """Recursively cast a variant to ``data_type``, replacing mistyped values with null."""
    if isinstance(data_type, ArrayType):
        items = try_variant_get(variant, "$", "array<variant>")
        return transform(items, lambda item: _cast_variant(item, data_type.elementType))
    if isinstance(data_type, StructType):
        children = [
            (field, try_variant_get(variant, f"$.{field.name}", "variant"))
            for field in data_type
        ]
        return struct(
            *(
                _cast_variant(child, field.dataType).alias(field.name)
                for field, child in children
            )
        )
    type_name = data_type.simpleString()
    value = try_variant_get(variant, "$", type_name)
    if type_name == "string":
        return value
    return when(schema_of_variant(variant).rlike(_ACCEPTED_TYPES[type_name]), value)

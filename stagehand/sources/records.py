"""Turn captured JSON feed records into a typed table, binding fields by name.

Each record is parsed once into ``map<string, variant>``. That parse accepts
bare ``NaN``, keeps every top-level key exactly as sent and records each
value's JSON type, so a value is taken only when its JSON type suits the target
column; a value of the wrong type, an absent key or JSON null gives NULL. A
record that is not a JSON object gives NULL in every field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fields of a milestone record, in the order the current-milestones table uses.
MILESTONE_SCHEMA = T.StructType(
    [
        T.StructField("milestone_id", T.LongType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("milestone_at", T.StringType()),
        T.StructField("milestone_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("valuation_usd", T.DoubleType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("confidence", T.DoubleType()),
                    T.StructField("source_description", T.StringType()),
                    T.StructField("tags", T.ArrayType(T.StringType())),
                ]
            ),
        ),
    ]
)

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def typed_value(v: Column, dtype: T.DataType) -> Column:
    """Extract a variant as ``dtype`` when its JSON type suits it, else NULL."""
    kind = _kind(v)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        numeric = kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(numeric, F.variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.StructType):
        fields = [
            typed_value(F.try_variant_get(v, _path(f.name), "variant"), f.dataType).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(kind.startswith("OBJECT"), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.when(
            kind.startswith("ARRAY"),
            F.transform(items, lambda x: typed_value(x, dtype.elementType)),
        )
    return F.try_variant_get(v, "$", dtype.simpleString())


def parse_record_map(record: Column) -> Column:
    """``map<string, variant>`` of a record's top-level keys, NULL if not an object.

    The record is read as the only element of an array, which rejects text
    after the object.
    """
    return F.transform(F.array(F.from_json(F.concat(F.lit("["), record, F.lit("]")), "array<map<string,variant>>")), lambda a: F.when(F.size(a) == 1, F.get(a, 0)))[0]


def records_to_table(
    df: DataFrame,
    record_col: str = "record",
    schema: T.StructType = MILESTONE_SCHEMA,
    keep: tuple[str, ...] = ("request_id", "seq"),
) -> DataFrame:
    """One typed row per record row, keeping the ``keep`` columns.

    No cleaning and no deduplication: bare NaN stays NaN, and repeated and
    revised records all stay.
    """
    fields = df.select(*keep, parse_record_map(F.col(record_col)).alias("_m"))
    cols = [typed_value(F.col("_m")[f.metadata.get("field", f.name)], f.dataType).alias(f.name) for f in schema.fields]
    return fields.select(*keep, *cols)


def _value_type(variant_type: str) -> T.DataType:
    """Type for a variant's type text: whole numbers are long, others double, only-null is void."""
    ddl = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", variant_type).replace("OBJECT<", "STRUCT<")
    return T.DataType.fromDDL(re.sub(r"\b(TINYINT|SMALLINT|INT)\b", "BIGINT", ddl))


def _storable(dtype: T.DataType) -> T.DataType:
    """The type of a column for these values; where all were null, text."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _storable(f.dataType)) for f in dtype])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_storable(dtype.elementType))
    return T.StringType() if isinstance(dtype, T.NullType) else dtype


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds values of both; in any order and grouping the result is the same."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_types(a.elementType, b.elementType))
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        types = {f.name: f.dataType for f in a}
        for f in b:
            types[f.name] = merge_types(types.get(f.name, T.NullType()), f.dataType)
        return T.StructType([T.StructField(n, types[n]) for n in sorted(types)])
    return T.VariantType()


def record_fields(df: DataFrame, record_col: str = "record", known: T.StructType = MILESTONE_SCHEMA) -> dict[str, T.DataType]:
    """The top-level fields of the records that ``known`` lacks, with the type that holds all their values.

    The types are merged in a distributed aggregate; one row per new field
    reaches the driver.
    """
    fields = df.select(F.explode(parse_record_map(F.col(record_col))).alias("name", "value"))
    new = fields.where(~F.col("name").isin(known.names)).groupBy("name").agg(F.schema_of_variant_agg("value").alias("type")).collect()
    return {r["name"]: _value_type(r["type"]) for r in new}


def schema_for(fields: dict[str, T.DataType], known: T.StructType = MILESTONE_SCHEMA, reserved: tuple[str, ...] = ("request_id", "seq")) -> T.StructType:
    """``known`` and a column for each of ``fields``, in the order of their names.

    A field named like a reserved or an earlier column (in any case) is stored
    as ``record_<name>``; the column's metadata keeps the field's own name.
    """
    found, taken = list(known.fields), {n.lower() for n in [*known.names, *reserved]}
    for field in sorted(fields):
        name = field
        while name.lower() in taken:
            name = f"record_{name}"
        taken.add(name.lower())
        found.append(T.StructField(name, _storable(fields[field]), metadata={"field": field}))
    return T.StructType(found)


def record_schema(df: DataFrame, record_col: str = "record", known: T.StructType = MILESTONE_SCHEMA, reserved: tuple[str, ...] = ("request_id", "seq")) -> T.StructType:
    """``known`` and a column for every other top-level field in the records."""
    return schema_for(record_fields(df, record_col, known), known, reserved)

"""Landed API responses: body shapes, quarantine and flattening into records.

A response body is parsed once with ``try_parse_json`` into a VARIANT and
then cast to a declared record layout, ``array<map<string,string>>``: every
field of a record arrives as its JSON text (numbers as their digits), so one
layout serves every dataset and the dataset's own value field is picked by
name afterwards.  Three body shapes are understood:

* a JSON array of records,
* an object whose ``data`` key holds such an array,
* an object of equal-length arrays, where record i takes element i of each.

Bodies that are null, not JSON or a JSON scalar carry no records; they are
listed by :func:`payload_quarantine` instead of failing the job.  All of this
is per-row work inside whole-stage code generation: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numeric import parse_reading
from gridcast.sources.tables import require_columns

PAYLOAD_COLUMNS = ("payload_id", "dataset_code", "area_id", "request_day", "http_status", "body")
BODY_END = "end of body"
RECORD_LAYOUT = "array<map<string,string>>"
COLUMNAR_LAYOUT = "map<string,array<string>>"

ROW_COLUMNS = ("payload_id", "rec_no", "dataset_code", "area_id", "publishTime", "startTime",
               "settlementDate", "settlementPeriod", "fuelType", "value")


def body_shape(body: Column, v: Column) -> Column:
    """'null', 'malformed', 'scalar', 'array' or 'object' for a body and its parsed variant."""
    is_array = F.try_variant_get(v, "$", "array<variant>").isNotNull()
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    return (F.when(body.isNull(), F.lit("null"))
            .when(v.isNull(), F.lit("malformed"))
            .when(is_array, F.lit("array"))
            .when(is_object, F.lit("object"))
            .otherwise(F.lit("scalar")))


def _columnar_records(cols: Column) -> Column:
    """Records of an object of equal-length arrays: record i takes element i of each."""
    n = F.aggregate(F.map_values(cols), F.lit(0),
                    lambda acc, a: F.greatest(acc, F.coalesce(F.size(a), F.lit(0))))
    keys = F.map_keys(cols)
    return F.when(n > 0, F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.map_from_arrays(keys, F.transform(F.map_values(cols),
                                                      lambda a: F.get(a, i))))
    ).otherwise(F.array().cast(RECORD_LAYOUT))


def with_records(shaped: DataFrame) -> DataFrame:
    """Add ``_records`` (``array<map<string,string>>``, null for no records) to shaped payloads.

    The data-key test is a path lookup, and the columnar layout is cast only
    for objects without a data key, in its own projection, so bodies of the
    other shapes never pay for it.
    """
    v = F.col("_v")
    has_data = F.try_variant_get(v, "$.data", "variant").isNotNull()
    typed = shaped.withColumn("_has_data", (F.col("shape") == "object") & has_data)
    typed = typed.withColumn("_cols", F.when(
        (F.col("shape") == "object") & ~F.col("_has_data"),
        F.try_variant_get(v, "$", COLUMNAR_LAYOUT)))
    records = (F.when(F.col("shape") == "array", F.try_variant_get(v, "$", RECORD_LAYOUT))
               .when(F.col("_has_data"), F.try_variant_get(v, "$.data", RECORD_LAYOUT))
               .when(F.col("shape") == "object", _columnar_records(F.col("_cols"))))
    return typed.withColumn("_records", records).drop("_has_data", "_cols")


def with_shape(payloads: DataFrame) -> DataFrame:
    """Add ``_v`` (the body parsed once) and ``shape``.

    The parser tolerates text after a complete value.  The body is therefore
    parsed as the first of two array elements, and is well-formed if the second
    is found right after it.  Separate projections keep the parse a single
    evaluation per row: the optimizer does not inline an expensive expression
    into several uses.
    """
    require_columns(payloads, PAYLOAD_COLUMNS, "api_payloads")
    framed = payloads.withColumn("_framed", F.try_parse_json(
        F.concat(F.lit("["), F.col("body"), F.lit(f', "{BODY_END}"]'))))
    ended = F.try_variant_get("_framed", "$[1]", "string") == BODY_END
    parsed = framed.withColumn(
        "_v", F.when(ended, F.try_variant_get("_framed", "$[0]", "variant"))).drop("_framed")
    return parsed.withColumn("shape", body_shape(F.col("body"), F.col("_v")))


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Responses whose body cannot be flattened: null, malformed or a JSON scalar."""
    shaped = with_shape(payloads).withColumnRenamed("shape", "reason")
    return shaped.where(F.col("reason").isin("null", "malformed", "scalar")).select(
        "payload_id", "dataset_code", "area_id", "request_day",
        F.col("http_status").cast("int"), "reason")


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record of every flattenable body, with its 0-based ``rec_no``.

    Keeps the payload's columns except the body and adds ``rec`` (the record
    as a field-name to JSON-text map).  Repeated payloads yield their records
    again under their own ``payload_id``.
    """
    keep = [c for c in payloads.columns if c != "body"]
    recorded = with_records(with_shape(payloads)).select(*keep, "_records")
    # the outer form keeps the optimizer from copying the parse into an inferred
    # "non-empty array" filter below the generator; empty bodies give a null position
    exploded = recorded.select(*keep, F.posexplode_outer("_records").alias("rec_no", "rec"))
    return exploded.where(F.col("rec_no").isNotNull())


def record_fields(records: DataFrame, value_field: Column) -> DataFrame:
    """Typed record fields: times and dates as text, the period as int, the reading as double."""
    rec = F.col("rec")
    return records.select(
        *[c for c in records.columns if c not in ("rec", "_value_field")],
        F.element_at(rec, F.lit("publishTime")).alias("publishTime"),
        F.element_at(rec, F.lit("startTime")).alias("startTime"),
        F.element_at(rec, F.lit("settlementDate")).alias("settlementDate"),
        F.element_at(rec, F.lit("settlementPeriod")).try_cast("int").alias("settlementPeriod"),
        F.element_at(rec, F.lit("fuelType")).alias("fuelType"),
        parse_reading(F.element_at(rec, value_field)).alias("value"),
    )


def json_payload_rows(payloads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every record of every landed response with its dataset's reading as ``value``.

    ``datasets`` is the dataset catalog (dataset_code, value_field); it is
    joined by dataset code.
    """
    require_columns(datasets, ["dataset_code", "value_field"], "feed_datasets")
    records = payload_records(payloads)
    catalog = datasets.select("dataset_code", F.col("value_field").alias("_value_field"))
    joined = records.join(catalog, "dataset_code", "left")
    typed = record_fields(joined, F.coalesce(F.col("_value_field"), F.lit("")))
    return typed.select(
        F.col("payload_id").cast("bigint"), F.col("rec_no").cast("int"), "dataset_code",
        F.col("area_id").cast("bigint"), "publishTime", "startTime", "settlementDate",
        "settlementPeriod", "fuelType", "value")

"""Parsing of raw CSV files stored as a table of lines: ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

Line 1 of each file is its header, and a record never spans lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import column
from lendscope.functions.csv_fields import (
    inferred_type,
    missing_to_null,
    parse_field,
    split_fields,
)

STATUS_OK = "ok"


def parse_lines(lines: DataFrame, schema: Mapping[str, str], key: str) -> DataFrame:
    """Parse each non-header line, appending a ``status`` and the typed columns defined by ``schema``.

    The status is the first match among ``blank``, ``malformed`` (unclosed quote or wrong field count),
    ``bad_number``, ``no_key`` and ``ok``. The typed columns are null unless the status is ``ok``.
    """
    fields = F.col("_fields")
    raw_values = {name: F.get(fields, position) for position, name in enumerate(schema)}
    has_parse_error = reduce(
        or_,
        (
            value.isNotNull() & column(name).isNull()
            for name, value in raw_values.items()
        ),
    )
    status = (
        F.when(F.coalesce("line_text", F.lit("")) == "", "blank")
        .when(~F.array_size(fields).eqNullSafe(len(schema)), "malformed")
        .when(has_parse_error, "bad_number")
        .when(column(key).isNull(), "no_key")
        .otherwise(STATUS_OK)
    )
    is_valid = F.col("status") == STATUS_OK
    return (
        lines.filter(F.col("line_no") > 1)
        .withColumn(
            "_fields", F.transform(split_fields(F.col("line_text")), missing_to_null)
        )
        .withColumns(
            {
                name: parse_field(raw_values[name], dtype)
                for name, dtype in schema.items()
            }
        )
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            *(F.when(is_valid, column(name)).alias(name) for name in schema),
        )
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field, with a data type inferred from all of the file's records.

    A record is a non-header line with the same field count as the header. Lines are aggregated by field
    count before being joined to the header, so a very large file does not skew the join.
    """
    join_keys = ["file_name", "width", "position"]

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.select(
            "file_name", split_fields(F.col("line_text")).alias("fields")
        )
        return split_df.select(
            "file_name",
            F.array_size("fields").alias("width"),
            F.posexplode_outer("fields").alias("position", "field"),
        )

    headers = explode_fields(lines.filter(F.col("line_no") == 1)).filter(
        F.col("position").isNotNull()
    )
    field_stats = (
        explode_fields(lines.filter(F.col("line_no") > 1))
        .withColumn("field", missing_to_null(F.col("field")))
        .groupBy(*join_keys)
        .agg(
            inferred_type(F.col("field")).alias("inferred_type"),
            F.count("*").alias("n_records"),
            F.count_if(F.col("field").isNull()).alias("n_missing"),
        )
    )
    return (
        headers.join(field_stats, join_keys, "left")
        .fillna({"inferred_type": "string", "n_records": 0, "n_missing": 0})
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            F.col("field").alias("column_name"),
            "inferred_type",
            "n_records",
            "n_missing",
        )
    )

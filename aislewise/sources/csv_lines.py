"""Strict, line-by-line parsing of CSV exports.

Spark's built-in CSV reader repairs stray quotes and accepts padded or non-finite numbers. Truncated or malformed
exports should be rejected instead, so each line is validated with native string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from aislewise.functions.numeric import parse_decimal, parse_integer

STATUS_OK = "ok"

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it has a stray or unclosed quote."""

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
        unquote,
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), unquoted_fields
    )


def parse_records(
    lines_df: DataFrame, schema: StructType, text_column: str = "line_text"
) -> DataFrame:
    """Parse each line, adding ``status`` and the typed columns of ``schema``, whose first column must be an integer ID.

    A line may start with one extra field, the exporting tool's row index. ``status`` is ``bad_shape``,
    ``header``, ``bad_id`` or ``ok``, and only ``ok`` lines have parsed values. Empty fields and unparseable numbers
    become null.
    """
    num_fields = len(schema)
    fields = F.col("_fields")
    record = F.col("_record")
    status = (
        F.when(record.isNull(), "bad_shape")
        .when(record[0] == schema[0].name, "header")
        .when(parse_integer(record[0]).isNull(), "bad_id")
        .otherwise(STATUS_OK)
    )
    validated_df = (
        lines_df.withColumn("_fields", split_fields(F.col(text_column)))
        .withColumn(
            "_record",
            F.when(
                F.size(fields).between(num_fields, num_fields + 1),
                F.slice(fields, -num_fields, num_fields),
            ),
        )
        .withColumn("status", status)
        .withColumn("_record", F.when(F.col("status") == STATUS_OK, record))
    )
    typed_columns = [
        _cast_field(record[index], field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return validated_df.select(*lines_df.columns, "status", *typed_columns)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, rejection reason and raw text."""
    return parsed_df.filter(F.col("status") != STATUS_OK).select(
        "line_id", "file_name", "line_no", F.col("status").alias("reason"), "line_text"
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, LongType):
        return parse_integer(field)
    if isinstance(data_type, DoubleType):
        return parse_decimal(field)
    return F.when(field != "", field).try_cast(data_type)

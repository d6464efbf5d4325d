"""Read and write Parquet and CSV files against a declared schema."""

from __future__ import annotations

import logging
import re
import uuid
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from aislewise.execution import create_local_df, collect_aggregates
from aislewise.functions.numeric import finite_or_null
from aislewise.operators.columns import require_columns
from aislewise.sources.schemas import Table

log = logging.getLogger(__name__)

Format = Literal["parquet", "csv"]
IfMissing = Literal["error", "empty"]

FOLDER_SEPARATOR = "::"
MULTI_LINE_SETTING = "spark.aislewise.csvMultiLine"
TOMBSTONE_MARKER = "_WITHDRAWN"

# Multiline CSV files are not splittable (one task per file), so large tables are written as many files.
ROWS_PER_CSV_FILE = 100_000

# Standard CSV (quotes are escaped by doubling) that preserves whitespace and microsecond precision.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark treats them literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob ``pattern`` on any Hadoop-compatible file system."""
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        glob_path
    )
    return sorted(match.getPath().toString() for match in matches or ())


def list_committed_versions(
    spark: SparkSession, path: str, marker: str = "_SUCCESS"
) -> dict[int, str]:
    """Return the version folders under ``path`` that contain ``marker``, keyed by ascending version number."""
    marker_paths = find_paths(spark, f"{escape_glob(path)}/v[0-9]*-*/{marker}")
    folder_names = [
        marker_path.removesuffix(f"/{marker}").rpartition("/")[2]
        for marker_path in marker_paths
    ]
    return {int(name[1:].partition("-")[0]): f"{path}/{name}" for name in folder_names}


def get_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version folder under ``path``, or ``None`` if there is none or it is tombstoned."""
    versions = list_committed_versions(spark, path)
    if not versions or find_paths(
        spark, f"{escape_glob(versions[max(versions)])}/{TOMBSTONE_MARKER}"
    ):
        return None
    return versions[max(versions)]


def handle_missing_input(
    spark: SparkSession, path: str, schema: StructType, missing: IfMissing
) -> DataFrame:
    """Raise ``FileNotFoundError``, or log a warning and return an empty DataFrame if ``missing`` is ``"empty"``."""
    if missing != "empty":
        raise FileNotFoundError(f"Input not found: {path}")
    log.warning("Input not found: %s. Going on with an empty table.", path)
    return create_local_df(spark, [], schema)


def write_files(df: DataFrame, path: str, file_format: Format = "parquet") -> None:
    """Write ``df`` to ``path``, which must not already exist."""
    csv_options = {
        **_CSV_DIALECT,
        "timestampFormat": _CSV_TIMESTAMP,
        "maxRecordsPerFile": ROWS_PER_CSV_FILE,
    }
    options = csv_options if file_format == "csv" else {}
    df.write.format(file_format).options(**options).save(path)


def read_output_files(
    spark: SparkSession, path: str, schema: StructType | None, file_format: Format
) -> DataFrame:
    """Read the output of :func:`write_files` losslessly, failing on malformed CSV records."""
    reader = spark.read.format(file_format)
    if file_format == "csv":
        # Use a null marker that never occurs in the data, so only unquoted empty fields are null and "" stays a string.
        strict_options = {
            "multiLine": True,
            "lineSep": "\n",
            "nullValue": uuid.uuid4().hex,
            "mode": "FAILFAST",
        }
        reader = reader.options(**_CSV_DIALECT, **strict_options)
    return reader.load(escape_glob(path), schema=schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files from an external system, inferring the schema unless ``schema`` is given.

    Declared columns are matched by header name, so a leading row index is ignored. Values that cannot be cast
    or are not finite become null. With ``multi_line``, fields may contain line breaks, but each file is read by
    a single task regardless of its size.
    """
    raw_df = spark.read.options(
        **_CSV_DIALECT, multiLine=multi_line, inferSchema=schema is None
    ).csv(escape_glob(path))
    if schema is None:
        return raw_df
    require_columns(raw_df, schema.names, path)
    typed_df = raw_df.select(
        *[F.col(field.name).try_cast(field.dataType) for field in schema]
    )
    double_columns = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    return typed_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in double_columns}
    )


def read_table(
    spark: SparkSession, folder: str, table: Table, missing: IfMissing = "error"
) -> DataFrame:
    """Read a table with its declared schema, trying job output ``<name>``, ``<name>.parquet``, then ``<name>.csv``.

    ``folder`` may list several folders, as in ``OUTPUT::INPUT``; the first that contains the table is used. A missing
    declared column raises :class:`~aislewise.operators.columns.MissingColumnsError`.
    """
    for base_path in (
        f"{search_dir}/{table.name}" for search_dir in folder.split(FOLDER_SEPARATOR)
    ):
        version_path = get_current_version(spark, base_path)
        if version_path and find_paths(spark, f"{escape_glob(version_path)}/*.csv"):
            return read_csv(spark, version_path, table.schema, multi_line=True)
        if version_path or find_paths(spark, escape_glob(f"{base_path}.parquet")):
            parquet_df = spark.read.parquet(
                escape_glob(version_path or f"{base_path}.parquet")
            )
            require_columns(parquet_df, table.schema.names, table.name)
            return parquet_df.to(table.schema)
        if find_paths(spark, escape_glob(f"{base_path}.csv")):
            return read_csv(
                spark,
                f"{base_path}.csv",
                table.schema,
                spark.conf.get(MULTI_LINE_SETTING, "false") == "true",
            )
    return handle_missing_input(
        spark, f"{folder}/{table.name}.parquet", table.schema, missing
    )


def compute_content_digest(df: DataFrame) -> str:
    """Compute a digest of all values in ``df``, independent of row order and file layout."""
    row_hash = F.xxhash64(
        *(expr for name in df.columns for expr in (df[name], df[name].isNull()))
    )
    return "{}:{}".format(
        *collect_aggregates(df, F.count("*"), F.sum(row_hash.cast("decimal(38,0)")))
    )


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream. It may be a single file or a folder that receives new files."""
    path = escape_glob(f"{folder}/{table.name}.parquet")
    if (
        find_paths(spark, path)
        and spark.read.schema(table.schema).parquet(path).inputFiles()
    ):
        require_columns(spark.read.parquet(path), table.schema.names, table.name)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{escape_glob(folder)}/{{{table.name}.parquet}}")

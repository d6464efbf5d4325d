"""Versioned output tables for job results.

Data is never overwritten in place. Each write goes to a new version folder, and readers use the latest version
that Spark has committed. Replacing a table is therefore atomic, a job can read the table it is replacing, and
a failed write does not affect readers. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.execution import run_in_parallel, create_local_df, get_checkpoint_dir
from aislewise.sources.files import (
    TOMBSTONE_MARKER,
    Format,
    IfMissing,
    handle_missing_input,
    list_committed_versions,
    get_current_version,
    read_output_files,
    write_files,
)

log = logging.getLogger(__name__)


def new_version_path(path: str, version: int) -> str:
    """Return a folder path for ``version``, with a random suffix to avoid colliding with failed write attempts."""
    return f"{path}/v{version:09d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class VersionedTable:
    """A table backed by the latest committed version under ``path``."""

    spark: SparkSession
    path: str
    file_format: Format = "parquet"

    def exists(self) -> bool:
        """Return whether the table has a current version."""
        return get_current_version(self.spark, self.path) is not None

    def withdraw(self, reason: str) -> None:
        """Tombstone the current version, if any. The table is treated as missing until it is written again."""
        if version_path := get_current_version(self.spark, self.path):
            write_files(
                create_local_df(self.spark, [[reason]], "reason string"),
                f"{version_path}/{TOMBSTONE_MARKER}",
                "csv",
            )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return a DataFrame that reads from the written files."""
        version_path = new_version_path(
            self.path,
            max(list_committed_versions(self.spark, self.path), default=0) + 1,
        )
        write_files(df, version_path, self.file_format)
        log.info("Wrote %s", version_path)
        return read_output_files(self.spark, version_path, df.schema, self.file_format)

    def read(
        self, schema: StructType | None = None, missing: IfMissing = "error"
    ) -> DataFrame:
        """Read the current version. Without a ``schema``, all CSV columns are read as strings."""
        version_path = get_current_version(self.spark, self.path)
        if not version_path:
            return handle_missing_input(
                self.spark, self.path, schema or StructType(), missing
            )
        return read_output_files(self.spark, version_path, schema, self.file_format)


class OutputFolder:
    """The output tables of one job. ``path`` defaults to a unique folder under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or f"{get_checkpoint_dir(spark)}/aislewise-{uuid.uuid4().hex}"

    def table(self, name: str, file_format: Format = "parquet") -> VersionedTable:
        """Return a handle to the table ``name``, which may not exist yet."""
        return VersionedTable(self.spark, f"{self.path}/{name}", file_format)

    def write(
        self,
        parquet: Mapping[str, DataFrame] | None = None,
        csv: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Replace multiple tables in parallel."""
        writes = [
            partial(self.table(name).replace, df)
            for name, df in (parquet or {}).items()
        ]
        writes += [
            partial(self.table(name, "csv").replace, df)
            for name, df in (csv or {}).items()
        ]
        run_in_parallel(self.spark, writes)

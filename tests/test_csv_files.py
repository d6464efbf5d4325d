"""Test that large tables are split across multiple CSV files."""

from pyspark.sql import functions as F

from aislewise.sources.outputs import VersionedTable


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    source_df = spark.range(250_000, numPartitions=1).withColumn(
        "text", F.lit('two\n"lines"')
    )
    written_df = VersionedTable(spark, str(tmp_path / "table"), "csv").replace(
        source_df
    )
    rows_per_file = written_df.groupBy(F.input_file_name()).count().collect()
    assert sorted(row_count for _, row_count in rows_per_file) == [
        50_000,
        100_000,
        100_000,
    ]
    assert written_df.exceptAll(source_df).isEmpty()

"""Test that streaming results match batch results regardless of arrival order, batching, restarts and failures."""

import random
from collections import Counter
from pathlib import Path

import pytest

from aislewise.operators.centroids import Centroids
from aislewise.operators.columns import MissingColumnsError
from aislewise.plans.catalog import get_reference_sql
from aislewise.plans.inputs import read_segmented_table
from aislewise.sources.files import read_table, stream_table
from aislewise.sources.schemas import (
    BASKETS,
    CUSTOMER_CSV_LINES,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    HELD_OUT_FEATURES,
    SEGMENT_CATALOG,
)
from aislewise.streaming.basket_intake import BasketIntake, build_range_filter
from aislewise.streaming.batches import BatchTable
from aislewise.streaming.scoring import SegmentScoring
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import ALL_TABLES, read_rows, write_file, write_tables

INPUT_TABLE_BY_JOB = {
    "stream_basket_intake": BASKETS,
    "stream_segment_item_support": BASKETS,
    "stream_segment_scoring": HELD_OUT_FEATURES,
    "stream_customer_upsert": CUSTOMER_CSV_LINES,
}


class StreamInputFolder:
    """An input folder in which one table arrives as three files of shuffled rows."""

    def __init__(self, source_dir, input_dir, table):
        self.table = table
        self.rows = read_rows(source_dir, table)
        self.dir = write_tables(
            input_dir,
            {
                other: read_rows(source_dir, other)
                for other in ALL_TABLES
                if other != table
            },
        )
        random.Random(0).shuffle(self.rows)

    def deliver(self, *parts):
        """Write each part to a hidden file, then rename it, so a running stream never reads a partial file."""
        table_dir = Path(self.dir) / f"{self.table.name}.parquet"
        for part in parts:
            write_file(table_dir / "_arriving", self.table, self.rows[part % 3 :: 3])
            (table_dir / "_arriving").rename(table_dir / f"{part}.parquet")


def test_duplicate_invoices_are_retracted_and_quarantined(spark, awkward_dir, tmp_path):
    source = StreamInputFolder(awkward_dir, tmp_path / "in", BASKETS)
    source.deliver(0, 1, 2)
    intake = BasketIntake(spark, str(tmp_path / "out"), compact_every=2)
    intake.start(
        stream_table(spark, source.dir, BASKETS, files_per_batch=1)
    ).awaitTermination()

    expected = run_sql(get_reference_sql()["basket_intake"], awkward_dir).drop_columns(
        "item_count"
    )
    assert_same_rows(
        intake.accepted.read().select(*expected.column_names).toArrow(), expected
    )
    invoice_counts = Counter(row["invoice_id"] for row in source.rows)
    duplicate_counts = {
        invoice_id: count for invoice_id, count in invoice_counts.items() if count > 1
    }
    assert (
        Counter(row.invoice_id for row in intake.quarantine.read().collect())
        == duplicate_counts
    )
    assert any("snapshots" in file for file in intake.accepted.read().inputFiles())


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    source = StreamInputFolder(awkward_dir, tmp_path / "in", BASKETS)
    intake = BasketIntake(spark, str(tmp_path / "out"))
    query = intake.start(stream_table(spark, source.dir, BASKETS), interval="1 second")
    try:
        source.deliver(0)
        query.processAllAvailable()
        source.deliver(1, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(get_reference_sql()["stream_basket_intake"], awkward_dir)
    assert_same_rows(intake.daily_totals.read().toArrow(), expected)


def test_stream_scoring_error_lists_missing_features(spark, small_dir, tmp_path):
    centroids = Centroids.fit(
        read_segmented_table(spark, small_dir, CUSTOMER_FEATURES), "segment", FEATURES
    )
    scoring = SegmentScoring(
        centroids, read_table(spark, small_dir, SEGMENT_CATALOG), str(tmp_path)
    )
    with pytest.raises(MissingColumnsError, match="tenure, is_male"):
        scoring.start(
            stream_table(spark, small_dir, HELD_OUT_FEATURES).drop("tenure", "is_male")
        )


def test_range_filter_excludes_gap_between_old_and_recent_invoices(spark):
    range_filter = build_range_filter(
        spark.range(9_900, 10_000).union(spark.range(7, 8)), "id", 7, 9_999
    )
    assert spark.range(10_000).filter(range_filter).count() == 101


def test_range_filter_uses_separate_ranges_for_sparse_invoice_ids(spark):
    invoices = spark.range(999_900, 1_000_000).union(spark.range(7, 999_000, 5_000))
    assert (
        spark.range(1_000_000)
        .filter(build_range_filter(invoices, "id", 7, 999_999))
        .count()
        == 300
    )
    assert (
        invoices.filter(
            build_range_filter(invoices, "id", 7, 999_999, ranges=3)
        ).count()
        == 300
    )


def test_compaction_keeps_base_snapshot_until_deltas_reach_comparable_size(
    spark, tmp_path
):
    table = BatchTable(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df.distinct()
    )

    def write_and_compact(batch_id, batch_df):
        table.record(batch_id, batch_df.coalesce(1))
        table.compact(batch_id, every=1)
        return {Path(file).parent for file in table.read().inputFiles()}

    (base_dir,) = write_and_compact(1, spark.range(100))
    for batch_id in (2, 3, 3):
        active_dirs = write_and_compact(
            batch_id, spark.range(96 + batch_id, 100 + batch_id)
        )
        assert base_dir in active_dirs and len(active_dirs) == 2
    assert (table.read(before=3).count(), table.read().count()) == (102, 103)
    (merged_dir,) = write_and_compact(4, spark.range(90, 150))
    assert merged_dir != base_dir and table.read().count() == 150

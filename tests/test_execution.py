"""Tests for checkpoint directories, size checks and query plans."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aislewise import execution
from aislewise.execution import (
    collect_bounded,
    create_local_df,
    get_checkpoint_dir,
    collect_aggregates,
    size_in_bytes_agg,
    compute_task_count,
)
from aislewise.plans.catalog import discover_jobs
from aislewise.sources.outputs import OutputFolder


def make_stub_session(master, checkpoint_dir):
    """Create a minimal SparkSession stub for resolving the checkpoint directory."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir},
        chosen=recorded_dirs,
    )


def test_output_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared")
    assert OutputFolder(session).path.startswith("hdfs:///shared/")
    assert session.chosen == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_size_estimate_includes_strings_nested_in_arrays(spark):
    df = create_local_df(
        spark, [(1, ["x" * 5000, None]), (2, None)], "id long, names array<string>"
    )
    for input_df in (df, df.select(F.struct("names").alias("nested"))):
        assert (
            5000 < collect_aggregates(input_df, size_in_bytes_agg(input_df))[0] < 5200
        )


@pytest.mark.parametrize("held_bytes", [100_000, 1 << 30])
def test_map_in_arrow_buffered_returns_all_rows_in_order(
    spark, monkeypatch, held_bytes
):
    monkeypatch.setattr(execution, "HELD_RESULT_BYTES", held_bytes)
    result_df = execution.map_in_arrow_buffered(
        spark.range(55_000, numPartitions=1), iter, "id long"
    )
    assert result_df.toArrow()["id"].to_pylist() == list(range(55_000))


def test_task_count_scales_with_workload(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        compute_task_count(spark, units, 10, 1000) for units in (0, 25, 1000, 10**6)
    ] == [1, 2, cores, 1000]


@pytest.mark.parametrize(
    "name, wanted, unwanted",
    [
        ("segment_spend_shares", "partial_avg", "customer_name"),
        (
            "clean_customer_records",
            "LessThanOrEqual(year_first_transaction,2025.0)",
            "Exchange",
        ),
        (
            "decode_typical_hour",
            "struct<customer_id:bigint,hour_sin:double,hour_cos:double>",
            "Python",
        ),
        ("seeded_customer_sample", "TakeOrderedAndProject", "Exchange"),
        ("nearest_customers", "WindowGroupLimit", "NestedLoop"),
        (
            "segment_basket_coverage",
            "struct<invoice_id:bigint,customer_id:bigint>",
            "list_of_goods",
        ),
    ],
)
def test_plans_use_column_pruning_pushdown_and_partial_aggregation(
    spark, small_dir, capsys, name, wanted, unwanted
):
    discover_jobs()[name](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert wanted in plan and unwanted not in plan

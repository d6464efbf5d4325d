"""Test the resumable pipeline that builds segments and rules from raw tables."""

import re
import shutil
from collections import Counter

import pytest

from aislewise.plans import chain
from aislewise.plans.chain import STAGES, SegmentationChain, segmentation_chain_resume
from aislewise.sources.schemas import BASKETS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_pandas_by_customer
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def unbroken(spark, small_dir, tmp_path_factory):
    pipeline = SegmentationChain(
        spark, small_dir, str(tmp_path_factory.mktemp("chain"))
    )
    pipeline.resume()
    return pipeline


def best_lift(baskets):
    item_counts = Counter(item for items in baskets for item in items)
    frequent_items = {
        item for item, count in item_counts.items() if count * 20 >= len(baskets)
    }
    counts = brute_force.frequent_itemsets(
        [items & frequent_items for items in baskets], 0.05
    )
    lifts = [
        counts[itemset]
        * len(baskets)
        / (counts[antecedent] * counts[tuple(sorted(set(itemset) - set(antecedent)))])
        for itemset in counts
        for antecedent in counts
        if set(antecedent) < set(itemset) and 2 * counts[itemset] >= counts[antecedent]
    ]
    return max(lifts, default=None)


def test_eight_learned_segments_explain_most_of_the_variance(unbroken):
    result = to_pandas_by_customer(unbroken.result())
    in_town = ~result["out_of_town"]
    assert (in_town == (result["segment_no"] > 0)).all() and set(
        result["segment_no"]
    ) == set(range(9))
    scaled = to_pandas_by_customer(
        unbroken.table("preparation", "customers_scaled")
    ).drop(columns="customer_id")[in_town]
    within_ss = brute_force.within_cluster_sum_of_squares(
        scaled.to_numpy(), result["segment_no"][in_town].to_numpy()
    )
    assert within_ss <= 0.5 * ((scaled - scaled.mean()) ** 2).to_numpy().sum()


def test_segment_basket_counts_and_lifts_match_brute_force(unbroken, small_dir):
    baskets = read_rows(small_dir, BASKETS)
    rows = unbroken.result().collect()
    invoice_counts = Counter(basket["invoice_id"] for basket in baskets)
    segment_by_customer = {row.customer_id: row.segment_no for row in rows}
    for segment, count, lift in {row[2:] for row in rows}:
        segment_baskets = [
            {
                name[1:-1]
                for name in re.findall(
                    """"[^"]*"|'[^']*'""", basket["list_of_goods"] or ""
                )
            }
            for basket in baskets
            if invoice_counts[basket["invoice_id"]] == 1
            and segment_by_customer.get(basket["customer_id"]) == segment
        ]
        assert (count, lift) == pytest.approx(
            (len(segment_baskets), best_lift(segment_baskets))
        )


def test_single_basket_segments_store_all_rules(spark, small_dir, tmp_path, unbroken):
    customer_by_segment = {
        row.segment_no: row.customer_id for row in unbroken.result().collect()
    }
    # Synthetic baskets: one in each of two segments.
    items_by_segment = {
        1: [f"item {i}" for i in range(7)],
        2: [f"item {i}" for i in range(50)],
    }
    template_row = read_rows(small_dir, BASKETS)[0]
    rows = [
        template_row
        | {
            "invoice_id": segment,
            "customer_id": customer_by_segment[segment],
            "list_of_goods": str(items_by_segment[segment]),
        }
        for segment in items_by_segment
    ]
    output_dir = shutil.copytree(unbroken._output_dir, tmp_path / "out")
    pipeline = SegmentationChain(
        spark, write_tables(tmp_path / "in", {BASKETS: rows}), str(output_dir)
    )
    pipeline.run("rules")

    rules_df = pipeline.table("rules", "segment_rules").where("segment_no = 1")
    assert rules_df.count() == rules_df.distinct().count() == 1_932
    expected_rule_count = str(3**50 - 2 * 2**50 + 1)
    (rule_class,) = pipeline.table("rules", "segment_rule_classes").collect()
    assert (
        rule_class.segment_no,
        rule_class.rule_count,
        rule_class.antecedent_items,
    ) == (2, expected_rule_count, sorted(items_by_segment[2]))
    summary_df = pipeline.table("rules", "segment_summary").select(
        "segment_no", "best_lift", "rule_count", "all_listed"
    )
    assert sorted(summary_df.collect())[:3] == [
        (0, None, "0", True),
        (1, 1.0, "1932", True),
        (2, 1.0, expected_rule_count, False),
    ]


def test_resumes_from_failed_stage(spark, small_dir, tmp_path, unbroken, monkeypatch):
    original_write_files = chain.write_files

    def fail_on_profiling_manifest(manifest, path):
        if "/profiling/" in path:
            raise OSError("made-up failure")
        original_write_files(manifest, path)

    def count_attempts():
        return [len(list((tmp_path / stage).iterdir())) for stage in STAGES]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(chain, "write_files", fail_on_profiling_manifest)
        segmentation_chain_resume(spark, small_dir, str(tmp_path))
    assert_same_rows(
        segmentation_chain_resume(spark, small_dir, str(tmp_path)).toArrow(),
        unbroken.result().toArrow(),
    )
    assert count_attempts() == [1, 1, 1, 2, 1]

    segmentation_chain_resume(spark, small_dir, str(tmp_path), redo="profiling")
    assert count_attempts() == [1, 1, 1, 3, 2]
    assert not SegmentationChain(spark, small_dir, str(tmp_path), seed=1).is_current(
        "clustering"
    )


def test_stage_raises_when_upstream_stage_is_incomplete(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="profiling has not finished"):
        SegmentationChain(spark, small_dir, str(tmp_path)).run("rules")

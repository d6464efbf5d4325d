"""Resumable, multi-stage pipeline from raw customers and baskets to segments and association rules.

Each stage run writes to its own versioned directory and commits by writing a manifest of its lineage. A directory
without a manifest is never read, and a completed stage is reused only while its manifest still matches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import create_local_df, materialize, spread
from aislewise.functions.geo import Circle
from aislewise.operators.baskets.all_rules import MAX_LISTED_RULES, mine_all_rules
from aislewise.operators.duplicates import DuplicateKeySplit
from aislewise.operators.joins import join_lookup
from aislewise.operators.quality import find_complete_columns
from aislewise.operators.segments import profile_groups
from aislewise.plans.geography import split_by_distance
from aislewise.plans.inputs import read_raw_baskets, with_items
from aislewise.plans.preparation import build_robust_features
from aislewise.plans.segmentation import cluster_customers_iteratively
from aislewise.plans.settings import CUSTOMER_KEY, SEED, TOWN
from aislewise.sources.files import (
    list_committed_versions,
    compute_content_digest,
    escape_glob,
    read_table,
    write_files,
)
from aislewise.sources.outputs import OutputFolder, new_version_path
from aislewise.sources.schemas import BASKETS, CUSTOMERS, Table

log = logging.getLogger(__name__)

STAGES = ("preparation", "geography", "clustering", "profiling", "rules")
RULE_SUPPORT = 0.05
RULE_CONFIDENCE = 0.5

_MANIFEST_SCHEMA = "settings string, input_digests array<string>, previous_run string"

Tables = dict[str, DataFrame]


class Stage(NamedTuple):
    """A pipeline stage: the function that builds its output tables, and the input tables it reads."""

    make: Callable[[], Tables]
    reads: Sequence[Table] = ()


class Chain:
    """A pipeline of named ``stages`` in execution order, bound to input and output directories and ``settings``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        stages: Mapping[str, Stage],
        settings: tuple,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir
        self._stages, self._settings = stages, f"{type(self).__name__}{settings}"

    def resume(self) -> None:
        """Run every stage that is incomplete or whose manifest is stale."""
        for stage in self._stages:
            if self.is_current(stage):
                log.info("Reusing the finished stage %s.", stage)
            else:
                self.run(stage)

    def run(self, stage: str) -> None:
        """Run one stage from the stored outputs of its upstream stages, even if it has already completed."""
        if stage not in self._stages:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {list(self._stages)}."
            )
        manifest = create_local_df(
            self._spark, [self._made_from(stage)], _MANIFEST_SCHEMA
        )
        run_dir = new_version_path(
            f"{self._output_dir}/{stage}", max(self._runs(stage), default=0) + 1
        )
        OutputFolder(self._spark, run_dir).write(parquet=self._stages[stage].make())
        write_files(manifest, f"{run_dir}/manifest")

    def is_current(self, stage: str) -> bool:
        """Return whether the stage completed with the current settings, inputs and latest run of the previous stage."""
        if not self._runs(stage):
            return False
        manifest = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            escape_glob(f"{self._latest_run(stage)}/manifest")
        )
        return tuple(manifest.first()) == self._made_from(stage)

    def table(self, stage: str, name: str) -> DataFrame:
        """Read a table from the latest completed run of a stage."""
        return OutputFolder(self._spark, self._latest_run(stage)).table(name).read()

    def _runs(self, stage: str) -> dict[int, str]:
        return list_committed_versions(
            self._spark, f"{self._output_dir}/{stage}", "manifest/_SUCCESS"
        )

    def _latest_run(self, stage: str) -> str:
        runs = self._runs(stage)
        if not runs:
            raise FileNotFoundError(
                f"The stage {stage} has not finished in {self._output_dir}."
            )
        return runs[max(runs)]

    def _made_from(self, stage: str) -> tuple:
        stage_names = list(self._stages)
        stage_index = stage_names.index(stage)
        previous_run = (
            self._latest_run(stage_names[stage_index - 1]).rpartition("/")[2]
            if stage_index
            else None
        )
        return (
            self._settings,
            [
                compute_content_digest(self._input(table))
                for table in self._stages[stage].reads
            ],
            previous_run,
        )

    def _input(self, table: Table) -> DataFrame:
        return read_table(self._spark, self._data_dir, table)


class SegmentationChain(Chain):
    """Pipeline of :data:`STAGES` from raw customers to iteratively clustered segments and their association rules."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        seed: int = SEED,
        town: Circle = TOWN,
    ) -> None:
        middle_stages = map(Stage, (self._locate, self._cluster, self._profile))
        stages = dict(
            zip(
                STAGES,
                [
                    Stage(self._prepare, [CUSTOMERS]),
                    *middle_stages,
                    Stage(self._mine, [BASKETS]),
                ],
            )
        )
        super().__init__(
            spark, data_dir, output_dir, stages, (seed, town, MAX_LISTED_RULES)
        )
        self._seed, self._town = seed, town

    def result(self) -> DataFrame:
        """Return each customer's segment, with the segment's basket count and the lift of its best rule."""
        segments = self.table("profiling", "customer_segments")
        summary = self.table("rules", "segment_summary")
        return join_lookup(segments, summary, ["segment_no"]).select(
            *segments.columns, "segment_baskets", "best_lift"
        )

    def _prepare(self) -> Tables:
        return build_robust_features(spread(self._input(CUSTOMERS))).tables()

    def _locate(self) -> Tables:
        return {
            "customers_located": split_by_distance(
                self.table("preparation", "customers_unscaled"), self._town
            )
        }

    def _cluster(self) -> Tables:
        scaled = self.table("preparation", "customers_scaled")
        town_flags = self.table("geography", "customers_located").select(
            CUSTOMER_KEY, (~F.col("in_town")).alias("out_of_town")
        )
        # Exclude all-null features: they could not be imputed and do not distinguish customers.
        feature_cols = find_complete_columns(scaled, scaled.drop(CUSTOMER_KEY).columns)
        clustering = cluster_customers_iteratively(
            materialize(scaled.join(town_flags, CUSTOMER_KEY)), feature_cols, self._seed
        )
        return {
            "classified_customers": clustering.assignments,
            "cluster_centroids": clustering.centroids,
        }

    def _profile(self) -> Tables:
        segments = self.table("clustering", "classified_customers").select(
            CUSTOMER_KEY, "out_of_town", "segment_no"
        )
        customers = self.table("preparation", "customers_unscaled").join(
            segments, CUSTOMER_KEY
        )
        feature_cols = (
            self.table("preparation", "customers_scaled").drop(CUSTOMER_KEY).columns
        )
        return {
            "customer_segments": segments,
            "segment_profiles": profile_groups(customers, "segment_no", feature_cols),
        }

    def _mine(self) -> Tables:
        segments = self.table("profiling", "customer_segments").select(
            CUSTOMER_KEY, "segment_no"
        )
        valid_baskets = DuplicateKeySplit(
            read_raw_baskets(self._spark, self._data_dir), ["invoice_id"]
        ).others()
        baskets = with_items(join_lookup(valid_baskets, segments, [CUSTOMER_KEY]))
        mining_result = mine_all_rules(
            baskets, ["segment_no"], RULE_SUPPORT, RULE_CONFIDENCE
        )
        summary = (
            self.table("profiling", "segment_profiles")
            .select("segment_no")
            .join(
                baskets.groupBy("segment_no").agg(
                    F.count("*").alias("segment_baskets")
                ),
                "segment_no",
                "left",
            )
            .join(mining_result.summary, "segment_no", "left")
        )
        return {
            "segment_rules": mining_result.rules,
            "segment_rule_classes": mining_result.classes,
            "segment_item_holders": mining_result.item_holders,
            "segment_summary": summary.fillna(
                {"segment_baskets": 0, "rule_count": "0", "all_listed": True}
            ),
        }


def segmentation_chain_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    redo: str | None = None,
) -> DataFrame:
    """Build segments and rules from raw customers and baskets, reusing the stages already stored in ``output_dir``.

    ``redo`` forces a rerun of the named stage and all downstream stages. A segment with too many rules to list is
    flagged in ``segment_summary``; its full rule set is represented in ``segment_rule_classes``.
    """
    chain = SegmentationChain(
        spark, data_dir, OutputFolder(spark, output_dir).path, seed
    )
    if redo:
        chain.run(redo)
    chain.resume()
    return chain.result()

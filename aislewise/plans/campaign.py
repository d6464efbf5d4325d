"""Pipeline from raw customers to named segments and campaign rules. Each stage reads persisted upstream outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import spread
from aislewise.operators.clustering.kmeans import fit_kmeans
from aislewise.operators.clustering.scaler_choice import select_best_trial
from aislewise.operators.duplicates import DuplicateKeySplit
from aislewise.operators.joins import join_lookup
from aislewise.operators.segments import profile_groups
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.baskets import campaign_rules
from aislewise.plans.chain import Chain, Stage, Tables
from aislewise.plans.preparation import build_clustering_features
from aislewise.plans.settings import AS_OF, CUSTOMER_KEY, SEED
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import BASKETS, CUSTOMERS, FEATURES, SEGMENT_CATALOG


class CampaignChain(Chain):
    """Campaign pipeline with the stages ``preparation``, ``segmentation``, ``profiling`` and ``rules``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        clusters: int,
        seed: int,
    ) -> None:
        stages = {
            "preparation": Stage(self._prepare, [CUSTOMERS]),
            "segmentation": Stage(self._segment, [SEGMENT_CATALOG]),
            "profiling": Stage(self._profile),
            "rules": Stage(self._mine, [BASKETS, SEGMENT_CATALOG]),
        }
        super().__init__(spark, data_dir, output_dir, stages, (clusters, seed))
        self._clusters, self._seed = clusters, seed

    def result(self) -> DataFrame:
        """Return each customer's segment with its size, basket count and top rule in the loose support tier."""
        segments_df = self.table("segmentation", "customer_segments")
        sizes_df = self.table("profiling", "cluster_profile").select(
            "cluster_no", "cluster_size"
        )
        clusters_df = sizes_df.join(
            self.table("rules", "cluster_baskets"), "cluster_no", "left"
        ).fillna(0)
        rule_cols = ["antecedent", "consequent", "lift"]
        top_rules_df = (
            self.table("rules", "campaign_rules")
            .filter("tier = 'loose' AND rule_rank = 1")
            .select("segment", *rule_cols)
        )
        enriched_df = join_lookup(
            join_lookup(segments_df, clusters_df, ["cluster_no"]),
            top_rules_df,
            ["segment"],
            "left",
        )
        return enriched_df.select(
            *segments_df.columns, "cluster_size", "cluster_baskets", *rule_cols
        )

    def _prepare(self) -> Tables:
        prepared = build_clustering_features(self._input(CUSTOMERS), AS_OF, self._seed)
        return {
            "customer_features": prepared.points().withColumn(
                "scaler", F.lit(select_best_trial(prepared.trials).method)
            )
        }

    def _segment(self) -> Tables:
        features_df = self.table("preparation", "customer_features")
        with PointSet.of(features_df, CUSTOMER_KEY, FEATURES) as points:
            model = fit_kmeans(points, [self._clusters], self._seed)[0].by_size()
        assigned_df = model.assign(features_df, distance="distance").select(
            CUSTOMER_KEY, "scaler", "cluster_no", "distance"
        )
        catalog_cols = ["segment", "recommended_action"]
        enriched_df = join_lookup(
            assigned_df,
            self._input(SEGMENT_CATALOG).select("cluster_no", *catalog_cols),
            ["cluster_no"],
            "left",
        )
        return {
            "customer_segments": enriched_df.select(*assigned_df.columns, *catalog_cols)
        }

    def _profile(self) -> Tables:
        labels_df = self.table("segmentation", "customer_segments").select(
            CUSTOMER_KEY, "cluster_no"
        )
        customers_df = self.table("preparation", "customer_features").join(
            labels_df, CUSTOMER_KEY
        )
        return {"cluster_profile": profile_groups(customers_df, "cluster_no", FEATURES)}

    def _mine(self) -> Tables:
        labels_df = self.table("segmentation", "customer_segments").select(
            CUSTOMER_KEY, "cluster_no", "segment"
        )
        baskets_df = join_lookup(
            DuplicateKeySplit(spread(self._input(BASKETS)), ["invoice_id"]).others(),
            labels_df,
            [CUSTOMER_KEY],
        )
        return {
            "campaign_rules": campaign_rules(baskets_df, self._input(SEGMENT_CATALOG)),
            "cluster_baskets": baskets_df.groupBy("cluster_no").agg(
                F.count("*").alias("cluster_baskets")
            ),
        }


def raw_to_campaign_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    seed: int = SEED,
    redo: str | None = None,
) -> DataFrame:
    """Prepare, segment and profile raw customers and mine each segment's campaign rules, skipping up-to-date stages.

    A stage's output is reused only if the content of its inputs is unchanged. ``redo`` forces the named stage to rerun.
    """
    chain = CampaignChain(
        spark, data_dir, OutputFolder(spark, output_dir).path, clusters, seed
    )
    if redo:
        chain.run(redo)
    chain.resume()
    return chain.result()

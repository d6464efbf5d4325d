"""Group profiling and label comparison. Rows with a null label are excluded from all groups."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import materialize, collect_aggregates
from aislewise.functions.numeric import percent
from aislewise.operators.columns import MAX_COLUMNS, melt
from aislewise.operators.encoding import build_category_index
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import top_per_group

log = logging.getLogger(__name__)


def profile_groups(
    df: DataFrame, label: str, features: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``cluster_size``, ``cluster_percentage`` of all labelled rows and feature means."""
    mean_exprs = [F.avg(name).alias(name) for name in features]
    groups_df = materialize(
        df.dropna(subset=label)
        .groupBy(label)
        .agg(F.count("*").alias("cluster_size"), *mean_exprs)
    )
    percentage = percent(
        F.col("cluster_size"),
        F.lit(collect_aggregates(groups_df, F.sum("cluster_size"))[0]),
    )
    return groups_df.select(
        label, "cluster_size", percentage.alias("cluster_percentage"), *features
    )


def group_means(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Return the ``centroid`` per group and ``column_name`` in long format, null if the group has no values."""
    wide_df = (
        df.dropna(subset=label)
        .groupBy(label)
        .agg(*[F.avg(name).alias(name) for name in columns])
    )
    return melt(wide_df, [label], columns, value="centroid")


def find_extreme_features(
    df: DataFrame, label: str, features: Sequence[str], count: int
) -> DataFrame:
    """Return the names of each group's ``top_features`` and ``bottom_features``, both sorted by descending mean."""
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("centroid"), "column_name")))[
        "column_name"
    ]
    count = min(count, len(features))
    extremes = F.slice(ranking, 1, count).alias("top_features"), F.slice(
        ranking, -count, count
    ).alias("bottom_features")
    return group_means(df, label, features).groupBy(label).agg(*extremes)


def find_distinctive_features(
    df: DataFrame, label: str, features: Sequence[str], count: int
) -> DataFrame:
    """Return each group's top ``count`` features by absolute z-score of ``group_mean`` against ``overall_mean``."""
    long_df = melt(df.dropna(subset=label), [label], features, "feature")
    stddev = F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias(
        "_deviation"
    )
    stats_df = materialize(
        long_df.groupingSets([["feature", label], ["feature"]], "feature", label).agg(
            F.avg("value").alias("group_mean"), stddev
        )
    )
    overall_df = (
        stats_df.filter(F.col(label).isNull())
        .drop(label)
        .dropna()
        .withColumnRenamed("group_mean", "overall_mean")
    )
    joined_df = (
        stats_df.dropna(subset=label)
        .drop("_deviation")
        .join(F.broadcast(overall_df), "feature")
    )
    scored_df = joined_df.withColumn(
        "z_score", (F.col("group_mean") - F.col("overall_mean")) / F.col("_deviation")
    )
    # Round so that floating-point summation error does not break ties between features.
    top_df = top_per_group(
        scored_df,
        [label],
        [F.round(F.abs("z_score"), 9).desc(), "feature"],
        count,
        "feature_rank",
    )
    return top_df.select(
        label, "feature_rank", "feature", "group_mean", "overall_mean", "z_score"
    )


def compare_centroids(
    df: DataFrame, label: str, columns: Sequence[str], mean_label: str | None = "mean"
) -> DataFrame:
    """Return the centroids with a ``scaled_value``, min-max scaled to [0, 1] across groups for each column.

    If ``mean_label`` is set, add one row per column, flagged ``is_mean_row``, with the mean of its centroids.
    """
    centroids_df = materialize(
        group_means(df, label, columns).withColumn(label, F.col(label).cast("string"))
    )
    overall_df = centroids_df.groupBy("column_name").agg(
        F.avg("centroid").alias("centroid"),
        F.min("centroid").alias("_low"),
        F.max("centroid").alias("_high"),
    )
    result_df = centroids_df.join(
        F.broadcast(overall_df.drop("centroid")), "column_name"
    ).withColumn("is_mean_row", F.lit(False))
    if mean_label is not None:
        result_df = result_df.unionByName(
            overall_df.withColumns(
                {label: F.lit(mean_label), "is_mean_row": F.lit(True)}
            )
        )
    centroid = F.col("centroid")
    low = F.col("_low")
    high = F.col("_high")
    # Group means of a constant column can differ by floating-point error, which scaling must not amplify.
    has_variation = high - low > 1e-13 * F.greatest(F.abs(low), F.abs(high))
    scaled = F.when(has_variation, (centroid - low) / (high - low)).when(
        centroid.isNotNull(), 0.0
    )
    return result_df.select(
        label, "is_mean_row", "column_name", centroid, scaled.alias("scaled_value")
    )


def value_shares(
    df: DataFrame, label: str, attributes: Mapping[str, tuple[Column, Sequence[str]]]
) -> DataFrame:
    """Count ``rows`` per group, ``attribute`` and listed ``value``, with their ``share`` among the listed values."""
    cells = []
    for attribute, (column, values) in attributes.items():
        for value in values:
            row_count = F.count_if(column == value)
            share = F.try_divide(row_count, F.count_if(column.isin(*values)))
            key_cols = F.lit(attribute).alias("attribute"), F.lit(value).alias("value")
            cells.append(
                F.struct(*key_cols, row_count.alias("rows"), share.alias("share"))
            )
    return (
        df.dropna(subset=label)
        .groupBy(label)
        .agg(F.array(*cells).alias("_cells"))
        .select(label, F.inline("_cells"))
    )


def cross_tabulate(df: DataFrame, row_label: str, column_label: str) -> DataFrame:
    """Cross-tabulate two label columns into ``rows`` and ``row_share`` per combination, including zero counts."""
    counts_df = materialize(
        df.select(row_label, column_label)
        .dropna()
        .groupBy(row_label, column_label)
        .count()
    )
    column_index_df = build_category_index(counts_df, column_label, "_place")
    totals_df = counts_df.groupBy(row_label).agg(F.sum("count").alias("_total"))
    indices = F.explode(F.sequence(F.lit(0), F.lit(column_index_df.count() - 1)))
    grid_df = join_lookup(
        totals_df.withColumn("_place", indices), column_index_df, ["_place"]
    )
    cells_df = grid_df.join(counts_df, [row_label, column_label], "left").withColumn(
        "rows", F.coalesce("count", F.lit(0))
    )
    return cells_df.select(
        row_label,
        column_label,
        "rows",
        (F.col("rows") / F.col("_total")).alias("row_share"),
    )


def pivot_to_matrix(
    df: DataFrame, rows: str, columns: str, value: str, order: Sequence | None = None
) -> DataFrame:
    """Pivot a long table, with one ``value`` per combination, into one column per distinct value of ``columns``.

    Column names are case-insensitive, so underscores are appended to a header that collides with an earlier one.
    If there are more than ``MAX_COLUMNS`` pivot values, all cells are returned in long format.
    """
    if order is None:
        order = sorted(
            header
            for (header,) in df.select(columns)
            .dropna()
            .distinct()
            .take(MAX_COLUMNS + 1)
        )
    if len(order) > MAX_COLUMNS:
        log.warning(
            "%s has over %d values, so its matrix keeps one row per cell.",
            columns,
            MAX_COLUMNS,
        )
        return df.select(rows, columns, value)
    headers = {rows.lower(): rows}
    for header in map(str, order):
        while header.lower() in headers or not header:
            header += "_"
        headers[header.lower()] = header
    return (
        df.groupBy(rows)
        .pivot(columns, list(order))
        .agg(F.first(value))
        .toDF(*headers.values())
    )


def sums_of_squares(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Return one row with ``rows``, ``group_count``, ``total_ss``, ``within_ss`` and ``r_squared`` (variance explained)."""
    long_df = melt(df.dropna(subset=label), [label], features)
    sum_squares = F.when(
        F.min("value") < F.max("value"), F.var_pop("value") * F.count("*")
    ).otherwise(0.0)
    grouped = long_df.groupingSets(
        [["column_name", label], ["column_name"]], "column_name", label
    )
    grouped = grouped.agg(F.count("*").alias("_rows"), sum_squares.alias("_scatter"))
    is_overall = F.col(label).isNull()
    is_first_feature = F.col("column_name") == features[0]
    total_ss = F.coalesce(F.sum(F.when(is_overall, F.col("_scatter"))), F.lit(0.0))
    within_ss = F.least(
        F.coalesce(F.sum(F.when(~is_overall, F.col("_scatter"))), F.lit(0.0)), total_ss
    )
    return grouped.agg(
        F.coalesce(F.max("_rows"), F.lit(0)).alias("rows"),
        F.count_if(is_first_feature & ~is_overall).alias("group_count"),
        total_ss.alias("total_ss"),
        within_ss.alias("within_ss"),
        (1 - F.try_divide(within_ss, total_ss)).alias("r_squared"),
    )


def lookup_code_names(
    df: DataFrame, code_col: str, catalog_df: DataFrame, name: str
) -> DataFrame:
    """Add a ``name`` column from the (code, name) rows of ``catalog_df``, falling back to the code as a string."""
    joined_df = join_lookup(df, catalog_df.toDF(code_col, name), [code_col], "left")
    return joined_df.select(
        *df.columns, F.coalesce(name, F.col(code_col).cast("string")).alias(name)
    )


def resolve_label_names(
    df: DataFrame, label: str, catalog_df: DataFrame, name: str
) -> DataFrame:
    """Like :func:`lookup_code_names`, for a mix of digit strings and names. Names and unmatched codes pass through."""
    code = F.when(F.col(label).rlike(r"\A[0-9]+\z"), F.col(label).try_cast("long"))
    joined_df = join_lookup(
        df.withColumn("_code", code), catalog_df.toDF("_code", name), ["_code"], "left"
    )
    return joined_df.select(*df.columns, F.coalesce(name, label).alias(name))

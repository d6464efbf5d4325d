"""Rule-based URL filtering, falling back to the likelihood ratio of two character-level language models.

One model is trained on the URLs that the rules allow and the other on those they block. A URL's *ratio* is its
log-likelihood ratio per byte, which makes URLs of different lengths comparable. A fifth of the labelled URLs is held
out from training and used to calibrate the ratio into a probability with Platt scaling.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import run_in_parallel, materialize, compute_task_count
from aislewise.llm.markov import (
    MarkovModel,
    fit_markov_model,
    with_log_likelihood_ratio,
)

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"

_URLS_PER_TASK = (10_000, 1_000_000)
_CALIBRATION_FOLDS = 5
# Smoothing bounds the ratios, so their cardinality at this precision stays low regardless of the number of URLs.
_RATIO_DECIMALS = 2
_MAX_NEWTON_ITERATIONS = 100


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier that models the log-odds of blocking as ``slope * ratio + intercept``."""

    allowed: MarkovModel
    blocked: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def with_ratio(self, pages: DataFrame, output_col: str = "ratio") -> DataFrame:
        """Add the per-byte log-likelihood ratio of ``url``, blocked versus allowed. Null URLs are treated as empty."""
        return with_log_likelihood_ratio(
            pages, "url", self.blocked, self.allowed, output_col
        )

    def with_block_probability(
        self, pages: DataFrame, output_col: str = "block_probability"
    ) -> DataFrame:
        """Add the calibrated probability that the rules would block a similar ``url``."""
        log_odds = self.slope * F.col(output_col) + self.intercept
        return self.with_ratio(pages, output_col).withColumn(
            output_col, 1 / (1 + F.exp(-log_odds))
        )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5, order: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` as in :func:`apply_rules`, plus ``block_probability``.

    A URL that matches no rule is blocked if that probability exceeds ``threshold``. Rows are classified by ``url``
    alone, and a null URL is treated as an empty string.
    """
    labelled = apply_rules(pages, rules)
    scored = fit_url_model(labelled, order).with_block_probability(labelled)
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` and its ``verdict``, or null.

    The host follows the first ``://`` and has A to Z lowercased. A null URL, or one without ``://``, has an empty
    host and path. Among rules of equal length, block rules take precedence.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    pages = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )

    def select_first_match(values: Sequence[str]) -> Column:
        cases = [
            F.when(_matches_rule(rule), value)
            for rule, value in zip(sorted_rules, values)
        ]
        return F.coalesce(*cases, F.lit(None).cast("string"))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    names = [rule.host + rule.path for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return pages.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def fit_url_model(labelled: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on each distinct ``url`` with a ``verdict``. If either class has no examples, it blocks nothing."""
    examples = materialize(labelled.select("url", "verdict").dropna().distinct())
    # A task's partial counts are smaller than its input only if it processes many URLs.
    examples = examples.coalesce(
        compute_task_count(labelled.sparkSession, examples.count(), *_URLS_PER_TASK)
    )
    is_holdout = F.pmod(F.xxhash64("url"), _CALIBRATION_FOLDS) == 0
    training_sets = [
        examples.filter(~is_holdout & (F.col("verdict") == verdict))
        for verdict in (ALLOW, BLOCK)
    ]
    fit_jobs = [partial(fit_markov_model, urls, "url", order) for urls in training_sets]
    model = UrlModel(*run_in_parallel(labelled.sparkSession, fit_jobs))
    if not (model.allowed.size and model.blocked.size):
        log.warning(
            "The rules must both allow and block some URLs before others can be judged by example."
        )
        return replace(model, slope=0.0, intercept=-np.inf)

    bins = (
        model.with_ratio(examples.filter(is_holdout))
        .groupBy(F.round("ratio", _RATIO_DECIMALS).alias("ratio"))
        .agg(
            *[
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in (BLOCK, ALLOW)
            ]
        )
    )
    ratios, blocked_counts, allowed_counts = (
        column.to_numpy() for column in bins.toArrow().sort_by("ratio").columns
    )
    if not (blocked_counts.any() and allowed_counts.any()):
        return model
    slope, intercept = fit_platt_scaling(ratios, blocked_counts, allowed_counts)
    return replace(model, slope=slope, intercept=intercept)


def fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to the class counts at each score and return its slope and intercept.

    Following Platt, the targets are smoothed away from 0 and 1, which keeps the slope finite for separable scores.
    """
    totals = positives + negatives
    targets = positives * (positives.sum() + 1.0) / (
        positives.sum() + 2
    ) + negatives / (negatives.sum() + 2)
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        return totals @ np.logaddexp(0, design @ coefs) - targets @ (design @ coefs)

    coefs = np.zeros(2)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = design.T @ (design * (totals * probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (targets - totals * probs))[0]
        coefs = min((coefs + step / 2**halvings for halvings in range(20)), key=loss)
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)

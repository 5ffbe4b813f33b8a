"""Covariate balance between treatment arms, before and after matching or weighting."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.causal.matching import matched_frequency_weight
from rentloom.causal.study import ARMS, Study
from rentloom.functions.numeric import round_significant
from rentloom.functions.sql import column, create_cross_product_df, quoted, text_literal
from rentloom.operators.wide import repartition_small_scan

IMBALANCE_THRESHOLD = 0.1

# These expressions use per-arm sums of the weights and of the weighted values, deviations and squared deviations.
_CENTERED_SUM_SQUARES_SQL = (
    "greatest(squares - try_divide(deviations * deviations, weights), 0)"
)
_STATISTIC_EXPRS = {
    "mean": "try_divide(total, weights)",
    "variance": f"try_divide({_CENTERED_SUM_SQUARES_SQL}, weights) * try_divide(weights, weights - 1)",
    "spread": "try_divide(squares, weights)",
    "centred_spread": f"try_divide({_CENTERED_SUM_SQUARES_SQL}, weights)",
}
_BATCH_SUMS_SCHEMA = (
    "arm long, number long, place long, n long, centre double, lowest double, highest double, "
    "weights double, total double, deviations double, squares double"
)


def _compute_batch_sums(study: Study, weights: Sequence[Column]) -> DataFrame:
    """Compute weighted sums per batch, arm, weight index (``number``) and covariate index (``place``).

    Deviations are relative to the arm's mean within the batch (``centre``).
    """
    n_weights = len(weights)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arms, *columns = (array.to_numpy() for array in batch.column(0).flatten())
            for arm in np.unique(arms):
                arm_indices = np.flatnonzero(arms == arm)
                w, x = np.split(
                    np.stack([array.take(arm_indices) for array in columns]),
                    [n_weights],
                )
                batch_mean = x.mean(axis=1)
                deviations = x.T - batch_mean
                weight_idx, covariate_idx = np.indices((n_weights, len(x)))
                sums = {
                    "arm": arm,
                    "number": weight_idx,
                    "place": covariate_idx,
                    "n": len(arm_indices),
                    "centre": batch_mean,
                    "lowest": x.min(axis=1),
                    "highest": x.max(axis=1),
                    "weights": w.sum(axis=1, keepdims=True),
                    "total": w @ x.T,
                    "deviations": w @ deviations,
                    "squares": w @ deviations**2,
                }
                yield pa.record_batch(
                    {
                        name: np.broadcast_to(value, covariate_idx.shape).ravel()
                        for name, value in sums.items()
                    }
                )

    # Use a struct: as top-level columns, each aliased covariate would double the constraints that Spark infers
    # from a filter on all covariates.
    values_struct = F.struct(
        column(study.treatment).cast("long").alias("arm"),
        *[
            F.coalesce(weight.cast("double"), F.lit(0.0)).alias(f"w{i}")
            for i, weight in enumerate(weights)
        ],
        *[
            F.expr(f"double({quoted(name)}) AS x{i}")
            for i, name in enumerate(study.covariates)
        ],
    )
    units_df = repartition_small_scan(study.units, study.key).filter(
        column(study.treatment).isin(0, 1)
    )
    return units_df.select(values_struct.alias("values")).mapInArrow(
        summarize_batches, _BATCH_SUMS_SCHEMA
    )


def compute_arm_moments(
    study: Study,
    weights: Mapping[str, Column],
    kinds: Sequence[str] = tuple(_STATISTIC_EXPRS),
) -> DataFrame:
    """Compute both arms' statistics in a single pass, returning one row per ``covariate`` and ``weighting``.

    Each statistic has a ``_treated`` and an ``_untreated`` column, which is null for an empty arm:

    - ``mean``: weighted mean
    - ``variance``: frequency-weighted sample variance
    - ``spread``: weighted mean squared deviation from the unweighted mean
    - ``centred_spread``: weighted mean squared deviation from the weighted mean
    - ``unweighted_variance``: unweighted sample variance

    The first four are computed only if listed in ``kinds``.
    """
    group_keys = ["place", "arm", "number"]
    arm_mean = F.try_divide(
        *[
            F.sum(term).over(Window.partitionBy(group_keys))
            for term in (F.expr("n * centre"), "n")
        ]
    )
    batch_sums_df = _compute_batch_sums(
        study, [F.lit(1), *weights.values()]
    ).withColumn("shift", F.col("centre") - arm_mean)
    # Give constant covariates a variance of exactly 0 rather than floating-point noise.
    sums_df = batch_sums_df.groupBy(group_keys).agg(
        F.sum("weights").alias("weights"),
        F.sum("total").alias("total"),
        F.expr("sum(deviations + shift * weights) AS deviations"),
        F.expr(
            "if(min(lowest) < max(highest), greatest(sum(squares + shift * (2 * deviations + shift * weights)), 0), 0)"
        ).alias("squares"),
    )
    # The unweighted sums (weight index 0) are shared by all weighting schemes.
    weightings_sql = f"array({', '.join(map(text_literal, weights))})"
    per_arm_df = sums_df.selectExpr(
        "place",
        "arm",
        f"explode(if(number = 0, {weightings_sql}, slice({weightings_sql}, int(number), 1))) AS weighting",
        f"if(number = 0, try_divide({_CENTERED_SUM_SQUARES_SQL}, weights - 1), NULL) AS unweighted_variance",
        *[
            f"if(number > 0, {_STATISTIC_EXPRS[kind]}, NULL) AS {kind}"
            for kind in kinds
        ],
    )
    # Add placeholder rows with a null arm so that every covariate appears even if the study is empty.
    placeholder_df = create_cross_product_df(
        study.units.sparkSession,
        place=range(len(study.covariates)),
        weighting=list(weights),
    )
    per_arm_df = per_arm_df.unionByName(placeholder_df, allowMissingColumns=True)
    covariate = F.expr(
        f"array({', '.join(map(text_literal, study.covariates))})[place] AS covariate"
    )
    pivot_aggs = [
        F.expr(f"max(if(arm = {treatment_value}, {kind}, NULL)) AS {kind}_{arm}")
        for kind in (*kinds, "unweighted_variance")
        for arm, treatment_value in ARMS.items()
    ]
    return per_arm_df.groupBy(covariate, "weighting").agg(*pivot_aggs)


def _absolute_smd(variance_prefix: str) -> Column:
    pooled_std_sql = (
        f"sqrt(({variance_prefix}_treated + {variance_prefix}_untreated) / 2)"
    )
    return round_significant(
        F.expr(f"try_divide(abs(mean_treated - mean_untreated), {pooled_std_sql})")
    ).alias("absolute_smd")


def _variance_ratio(variance_prefix: str) -> Column:
    return round_significant(
        F.try_divide(f"{variance_prefix}_treated", f"{variance_prefix}_untreated")
    ).alias("variance_ratio")


def _rank_within_weighting(order_col: str) -> Column:
    """Rank covariates in descending order within each weighting. Each window partition has only one row per covariate."""
    return F.row_number().over(
        Window.partitionBy("weighting").orderBy(
            F.desc_nulls_last(order_col), "covariate"
        )
    )


def compute_standardized_mean_differences(
    moments_df: DataFrame, threshold: float = IMBALANCE_THRESHOLD
) -> DataFrame:
    """Compute absolute standardized mean differences (SMD) from ``compute_arm_moments``, flagging those above the threshold.

    The denominator always uses the unweighted variances, so a weighting cannot lower its SMD by inflating the variance.
    """
    smd_df = moments_df.select(
        "covariate",
        "weighting",
        "mean_treated",
        "mean_untreated",
        _absolute_smd("unweighted_variance"),
    )
    return smd_df.withColumn(
        "imbalanced", F.coalesce(F.col("absolute_smd") > threshold, F.lit(False))
    )


def compute_variance_ratios(
    moments_df: DataFrame, use_weighted_mean: bool = False
) -> DataFrame:
    """Return both arms' weighted variances from ``compute_arm_moments``, their ratio and its descending rank.

    Deviations are relative to each arm's unweighted mean unless ``use_weighted_mean`` is set.
    """
    variance_prefix = "centred_spread" if use_weighted_mean else "spread"
    variance_cols = [
        F.col(f"{variance_prefix}_{arm}").alias(f"variance_{arm}") for arm in ARMS
    ]
    ratios_df = moments_df.select(
        "covariate", "weighting", *variance_cols, _variance_ratio(variance_prefix)
    )
    return ratios_df.withColumn("ratio_rank", _rank_within_weighting("variance_ratio"))


def matched_balance(matched_study: Study) -> DataFrame:
    """Compute each covariate's SMD and variance ratio in the matched sample, each ranked largest first.

    Requires the ``times_used`` column: units are frequency-weighted instead of being duplicated.
    """
    return (
        compute_arm_moments(
            matched_study,
            {"matched": matched_frequency_weight()},
            kinds=["mean", "variance"],
        )
        .select(
            "covariate",
            "weighting",
            *[f"{kind}_{arm}" for kind in ("mean", "variance") for arm in ARMS],
            _absolute_smd("variance"),
            _variance_ratio("variance"),
        )
        .withColumns(
            {
                "smd_rank": _rank_within_weighting("absolute_smd"),
                "ratio_rank": _rank_within_weighting("variance_ratio"),
            }
        )
        .drop("weighting")
    )

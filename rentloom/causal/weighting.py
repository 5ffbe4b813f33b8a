"""Inverse probability weighting (IPW)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.causal.study import ARMS, Study
from rentloom.functions.moments import weighted_mean
from rentloom.functions.numeric import clipped
from rentloom.functions.sql import column

DEFAULT_CLIP_BOUNDS = (0.05, 0.95)


def scores_by_weighting(
    clip_bounds: tuple[float, float] = DEFAULT_CLIP_BOUNDS,
) -> dict[str, Column]:
    """Return the propensity score for each weighting scheme: 'plain', and 'clipped' to limit extreme weights."""
    if not 0 <= clip_bounds[0] <= clip_bounds[1] <= 1:
        raise ValueError(f"the clip bounds {clip_bounds} are not a range within 0..1")
    return {"plain": F.col("score"), "clipped": clipped(F.col("score"), *clip_bounds)}


def inverse_propensity_weight(study: Study, score: Column) -> Column:
    """Return the inverse probability of the unit's observed arm, without stabilization or normalization."""
    return F.try_divide(
        F.lit(1.0), F.when(study.is_treated, score).otherwise(1 - score)
    )


def weights_by_weighting(
    study: Study, clip_bounds: tuple[float, float] = DEFAULT_CLIP_BOUNDS
) -> dict[str, Column]:
    """Return the weight column for each weighting scheme: 'none', 'plain' and 'clipped'."""
    weights = {
        name: inverse_propensity_weight(study, score)
        for name, score in scores_by_weighting(clip_bounds).items()
    }
    return {"none": F.lit(1.0), **weights}


def _arm_weights(study: Study, weight: Column) -> list[Column]:
    return [
        F.when(column(study.treatment) == treatment_value, weight)
        for treatment_value in ARMS.values()
    ]


def weighted_mean_aggregates(study: Study, weight: Column) -> list[Column]:
    """Return aggregate expressions for the treated and untreated weighted mean outcomes; null for an empty arm."""
    return [
        weighted_mean(column(study.outcome), arm_weight)
        for arm_weight in _arm_weights(study, weight)
    ]


def effective_sample_size_aggregates(study: Study, weight: Column) -> list[Column]:
    """Return aggregate expressions for the Kish effective sample size of the treated and untreated arms."""
    return [
        F.try_divide(F.sum(arm_weight) ** 2, F.sum(arm_weight * arm_weight))
        for arm_weight in _arm_weights(study, weight)
    ]


def estimate_weighting_effects(
    study: Study, weights: Mapping[str, Column]
) -> DataFrame:
    """Compute each arm's total weight and mean outcome, plus the ATE, in a single pass. Returns one row per weighting."""
    weighting_structs = [
        F.struct(
            F.lit(name).alias("weighting"),
            *[
                F.coalesce(F.sum(arm_weight), F.lit(0.0)).alias(f"weight_{arm}")
                for arm, arm_weight in zip(ARMS, _arm_weights(study, weight))
            ],
            *[
                mean.alias(f"mean_{arm}")
                for arm, mean in zip(ARMS, weighted_mean_aggregates(study, weight))
            ],
        )
        for name, weight in weights.items()
    ]
    means_df = study.units.agg(F.array(*weighting_structs).alias("rows")).select(
        F.inline("rows")
    )
    return means_df.withColumn("ate", F.expr("mean_treated - mean_untreated"))

"""Average treatment effect (ATE) estimates from matching, inverse probability weighting (IPW) and clipped IPW."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom.causal import matching, weighting
from rentloom.causal.study import Study


def arm_size_aggregates(study: Study) -> list[Column]:
    """Return aggregate expressions for ``n_treated`` and ``n_untreated``."""
    return [
        F.count_if(study.is_treated).alias("n_treated"),
        F.count_if(~study.is_treated).alias("n_untreated"),
    ]


def effect_aggregates(
    matched_study: Study, clip_bounds: tuple[float, float]
) -> list[Column]:
    """Return aggregate expressions for both mean outcomes and the ATE under matching, IPW and clipped IPW."""
    weights = weighting.weights_by_weighting(matched_study, clip_bounds)
    means_by_method = {
        "matching": matching.matched_mean_aggregates(matched_study),
        "ipw": weighting.weighted_mean_aggregates(matched_study, weights["plain"]),
        "clipped": weighting.weighted_mean_aggregates(
            matched_study, weights["clipped"]
        ),
    }
    return [
        estimate.alias(f"{method}_{suffix}")
        for method, (treated, untreated) in means_by_method.items()
        for suffix, estimate in {
            "treated": treated,
            "untreated": untreated,
            "ate": treated - untreated,
        }.items()
    ]

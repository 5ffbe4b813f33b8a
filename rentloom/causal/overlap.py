"""Propensity score overlap (common support) diagnostics: data for density plots and histograms."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.causal.matching import matched_frequency_weight
from rentloom.causal.study import ARMS, Study
from rentloom.causal.weighting import inverse_propensity_weight
from rentloom.functions.moments import frequency_weighted_variance
from rentloom.functions.sql import column, create_cross_product_df
from rentloom.storage.scratch import materialize

# At this many bandwidths the kernel has decayed to 1e-31 of its peak, far below the sum's rounding error.
KERNEL_CUTOFF_BANDWIDTHS = 12
GRID_MARGIN = 3
DENSITY_FLOOR = 1e-9


def estimate_kernel_densities(
    counts_df: DataFrame, group_cols: list[str], bandwidth_factor: Column, n_points: int
) -> DataFrame:
    """Compute Gaussian kernel density estimates from rows of ``score`` and count ``n``, for a small number of groups.

    The bandwidth is Scott's rule times ``bandwidth_factor``. Each score contributes only to grid points
    within the kernel cutoff, and the sums are partially aggregated before the shuffle.
    """
    stddev = F.sqrt(frequency_weighted_variance(F.col("score"), F.col("n")))
    group_stats_df = counts_df.groupBy(group_cols).agg(
        (stddev * F.pow(F.sum("n"), -0.2) * bandwidth_factor).alias("bandwidth"),
        F.sum("n").alias("total"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
    )
    grids_df = materialize(
        group_stats_df.filter("bandwidth > 0").selectExpr(
            *group_cols,
            "bandwidth",
            f"lowest - {GRID_MARGIN} * bandwidth AS start",
            f"(highest - lowest + {2 * GRID_MARGIN} * bandwidth) / {n_points - 1} AS step",
            "total",
        )
    )
    first_idx_sql = f"greatest(int(floor((score - {KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - start) / step)), 0)"
    last_idx_sql = f"least(int(ceil((score + {KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - start) / step)), {n_points - 1})"
    kernel_sums_df = (
        counts_df.join(F.broadcast(grids_df), group_cols)
        .withColumn(
            "grid_no", F.expr(f"explode(sequence({first_idx_sql}, {last_idx_sql}))")
        )
        .groupBy(*group_cols, "grid_no")
        .agg(
            F.expr(
                "sum(n * exp(-pow((start + grid_no * step - score) / bandwidth, 2) / 2)) AS kernels"
            )
        )
    )
    density = F.expr(f"kernels / (total * bandwidth * {math.sqrt(2 * math.pi)}D)")
    return (
        grids_df.withColumn("grid_no", F.expr(f"explode(sequence(0, {n_points - 1}))"))
        .join(kernel_sums_df, [*group_cols, "grid_no"], "left")
        .select(
            *group_cols,
            "grid_no",
            "bandwidth",
            F.expr("start + grid_no * step AS grid_score"),
            F.when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
        )
    )


def score_densities(
    matched_study: Study, n_points: int = 200, matched_bandwidth_factor: float = 0.5
) -> DataFrame:
    """Estimate each arm's score density 'before' and 'after' matching. Requires the ``times_used`` column.

    Groups with fewer than two distinct scores have no valid bandwidth and produce no rows.
    """
    grouped = matched_study.units.groupBy(
        column(matched_study.treatment).alias("treatment"), "score"
    )
    counts_df = materialize(
        grouped.agg(
            F.count("*").alias("before"),
            F.sum(matched_frequency_weight()).alias("after"),
        )
    )
    bandwidth_factor = F.when(
        F.col("stage") == "after", matched_bandwidth_factor
    ).otherwise(1.0)
    stage_counts_df = counts_df.unpivot(
        ["treatment", "score"], ["before", "after"], "stage", "n"
    )
    return estimate_kernel_densities(
        stage_counts_df, ["stage", "treatment"], bandwidth_factor, n_points
    )


def compute_weight_histogram(
    study: Study, scores: Mapping[str, Column], n_bins: int = 20
) -> DataFrame:
    """Count units and sum their weights per weighting, arm and score bin, including empty bins."""
    weighting_structs = [
        F.struct(
            F.lit(name).alias("weighting"),
            score.alias("p"),
            inverse_propensity_weight(study, score).alias("weight"),
        )
        for name, score in scores.items()
    ]
    binned_df = (
        study.units.select(
            column(study.treatment).alias("arm"), F.inline(F.array(*weighting_structs))
        )
        .filter("p IS NOT NULL")
        .withColumn("bin_no", F.expr(f"least(int(floor(p * {n_bins})), {n_bins - 1})"))
    )
    bins_df = create_cross_product_df(
        binned_df.sparkSession,
        weighting=list(scores),
        arm=list(ARMS.values()),
        bin_no=range(n_bins),
    )
    return (
        binned_df.unionByName(bins_df, allowMissingColumns=True)
        .groupBy("weighting", F.col("arm").alias(study.treatment), "bin_no")
        .agg(
            (F.col("bin_no") * (1 / n_bins)).alias("bin_start"),
            F.count("p").alias("n_units"),
            F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"),
            F.max("weight").alias("max_weight"),
        )
    )

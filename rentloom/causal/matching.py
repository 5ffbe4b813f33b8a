"""Nearest-neighbor propensity score matching: 1:1, with replacement, in both directions and without a caliper."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.causal.study import ARMS, Study
from rentloom.functions.sql import column, create_literal_df, quoted
from rentloom.operators.joins import attach
from rentloom.operators.ordering import SLICE, split_into_sorted_slices
from rentloom.storage.scratch import materialize, with_size_statistics


def with_matches(study: Study, on: str = "score") -> Study:
    """Add ``match_id``, ``match_<on>`` and ``match_outcome`` from the opposite arm's nearest neighbor by column ``on``.

    Ties are broken by the lowest key. The columns are null if the opposite arm is empty.

    Units in the same arm with equal scores share a match, so only distinct scores are searched. These are range-partitioned
    into sorted slices; a score's neighbors are either in its own slice or at the nearest boundary of another.
    """
    candidate_aggs = [
        F.expr(
            f"{agg_sql} FILTER (WHERE {quoted(study.treatment)} = {treatment_value}) AS {arm}_{name}"
        )
        for arm, treatment_value in ARMS.items()
        for name, agg_sql in {
            "id": f"min({quoted(study.key)})",
            "outcome": f"min_by({quoted(study.outcome)}, {quoted(study.key)})",
        }.items()
    ]
    scores_df = study.units.groupBy(F.col(on).alias("value")).agg(*candidate_aggs)
    sliced_df = split_into_sorted_slices(scores_df, ["value"]).selectExpr(
        "value",
        SLICE,
        *[
            f"nvl2({arm}_id, struct(value, {arm}_id AS id, {arm}_outcome AS outcome), NULL) AS {arm}"
            for arm in ARMS
        ],
    )
    nearest_cols = [_nearest_candidate_in_arm(arm).alias(f"_{arm}") for arm in ARMS]
    nearest_df = _with_boundary_candidates(sliced_df).select(
        F.col("value").alias(on), *nearest_cols
    )
    match = F.when(study.is_treated, F.col("_untreated")).otherwise(F.col("_treated"))
    matched_df = attach(
        study.units, materialize(nearest_df), [on], spread_by=[quoted(study.key)]
    ).withColumns(
        {
            "match_id": match["id"],
            f"match_{on}": match["value"],
            "match_outcome": match["outcome"],
        }
    )
    return study.with_units(matched_df.drop("_treated", "_untreated"))


def _with_boundary_candidates(sliced_df: DataFrame) -> DataFrame:
    """Add each arm's last candidate from preceding slices and first candidate from following slices.

    The result has one partition per slice. Only one row per slice is collected to the driver and broadcast.
    """
    bounds_df = sliced_df.groupBy(SLICE).agg(
        *[F.max(arm).alias(f"{arm}_before") for arm in ARMS],
        *[F.min(arm).alias(f"{arm}_after") for arm in ARMS],
    )
    rows = [row.asDict(recursive=True) for row in sorted(bounds_df.collect())]
    for col_name in bounds_df.columns[1:]:
        last_non_null = None
        for row in rows if col_name.endswith("_before") else reversed(rows):
            row[col_name], last_non_null = last_non_null, row[col_name] or last_non_null
    boundary_candidates_df = create_literal_df(
        sliced_df.sparkSession, [list(row.values()) for row in rows], bounds_df.schema
    )
    return sliced_df.repartitionById(max(len(rows), 1), SLICE).join(
        F.broadcast(boundary_candidates_df), SLICE
    )


def _nearest_candidate_in_arm(arm: str) -> Column:
    """Return the arm's nearest candidate, comparing the closest ones at or below and at or above the row's value."""
    slice_window = Window.partitionBy(SLICE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    below = F.coalesce(F.max(arm).over(slice_window.orderBy("value")), f"{arm}_before")
    above = F.coalesce(
        F.min(arm).over(slice_window.orderBy(F.desc("value"))), f"{arm}_after"
    )
    dist_below = F.col("value") - below["value"]
    dist_above = above["value"] - F.col("value")
    prefer_above = (dist_above < dist_below) | (
        (dist_above == dist_below) & (above["id"] < below["id"])
    )
    return F.when(prefer_above, above).otherwise(F.coalesce(below, above))


def with_times_used(matched_study: Study) -> Study:
    """Add ``times_used``, the number of times each unit was selected as a match."""
    units_df = materialize(matched_study.units)
    match_counts_df = units_df.groupBy(F.col("match_id").alias(matched_study.key)).agg(
        F.count("*").alias("times_used")
    )
    return matched_study.with_units(
        units_df.join(match_counts_df, matched_study.key, "left").fillna(
            {"times_used": 0}
        )
    )


def matched_frequency_weight() -> Column:
    """Return a unit's frequency in the matched sample: once as itself, plus ``times_used`` as a match."""
    return F.col("times_used") + 1


def potential_outcomes(matched_study: Study) -> dict[str, Column]:
    """Return a unit's potential outcomes: observed for its own arm, imputed from its match for the opposite arm."""
    observed = column(matched_study.outcome)
    counterfactual = F.col("match_outcome")
    return {
        "outcome_treated": F.when(matched_study.is_treated, observed).otherwise(
            counterfactual
        ),
        "outcome_untreated": F.when(matched_study.is_treated, counterfactual).otherwise(
            observed
        ),
    }


def matched_mean_aggregates(matched_study: Study) -> list[Column]:
    """Return aggregate expressions for the mean treated and untreated potential outcomes; null if either arm is empty."""
    has_match = F.col("match_id").isNotNull()
    return [
        F.avg(F.when(has_match, outcome))
        for outcome in potential_outcomes(matched_study).values()
    ]


def estimate_matching_effect(matched_study: Study) -> DataFrame:
    """Return a single row with both mean outcomes and their difference, the average treatment effect (ATE)."""
    mean_treated, mean_untreated = matched_mean_aggregates(matched_study)
    return matched_study.units.agg(
        F.count("*").alias("n_units"),
        mean_treated.alias("mean_treated"),
        mean_untreated.alias("mean_untreated"),
        (mean_treated - mean_untreated).alias("ate"),
    )


def build_matched_sample(matched_study: Study) -> DataFrame:
    """Return two rows per unit, 'self' and 'match', each with that member's treatment, outcome, score and covariates."""
    key = quoted(matched_study.key)
    units_df = with_size_statistics(matched_study.units)
    members_df = units_df.selectExpr(
        f"{key} AS member_id",
        f"{quoted(matched_study.treatment)} AS treatment",
        f"{quoted(matched_study.outcome)} AS outcome",
        "score AS propensity_score",
        *map(quoted, matched_study.covariates),
    )
    pairs_df = units_df.filter("match_id IS NOT NULL").selectExpr(
        key, "'match' AS member_role", "match_id AS member_id"
    )
    self_rows_df = members_df.selectExpr(
        f"member_id AS {key}", "'self' AS member_role", "*"
    )
    return self_rows_df.unionByName(
        attach(pairs_df, members_df, ["member_id"], spread_by=[key])
    )

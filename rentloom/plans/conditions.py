"""Estimate the effect of each letting condition on rent per m², from the raw listings in a single job."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.causal import balance, effects, matching, overlap, weighting
from rentloom.causal.design import has_term, build_study_table
from rentloom.causal.propensity import estimate_propensity_scores
from rentloom.causal.study import ARMS, Study
from rentloom.features.tables import FeatureTables
from rentloom.operators.tags import collect_tags, build_tag_dictionary
from rentloom.session import run_concurrently
from rentloom.settings import LABEL, RENT
from rentloom.sources.tables import read_table
from rentloom.storage.outputs import Outputs
from rentloom.storage.scratch import materialize

# Letting term IDs: pets allowed, no couples, instruments allowed, office use allowed, guarantor required.
TERM_IDS = ("910101", "920202", "930301", "940402", "950503")


def letting_condition_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    term_ids: Sequence[str] = TERM_IDS,
    balanced: bool = True,
    clip: tuple[float, float] = weighting.DEFAULT_CLIP_BOUNDS,
) -> DataFrame:
    """Estimate each letting condition's effect on rent per m², adjusting for flat attributes, location and tags.

    The study units are labelled, unrenovated flats with recorded letting terms. A flat is treated if its terms
    contain the condition's ID. Each condition has its own propensity model; all are fitted in the same data passes.

    Returns one row per condition with the arm sizes, the unadjusted means, the matching, weighting and clipped
    weighting estimates, and ``max_smd``, the largest absolute standardized mean difference under clipped weights.
    If either arm is empty, only the arm sizes are populated. Covariate balance and overlap histograms for every
    condition are written under ``conditions``.
    """
    if not term_ids or not all(term_ids):
        raise ValueError("name at least one letting condition, and none by an empty id")
    treatments = {
        f"treated_{index}": term_id
        for index, term_id in enumerate(dict.fromkeys(term_ids))
    }
    outputs = Outputs.of(spark, data_dir, output_dir)
    features_df = FeatureTables(data_dir, outputs).current("train")
    tags = collect_tags(build_tag_dictionary(read_table(spark, data_dir, "tag_master")))
    study_df = build_study_table(
        features_df.join(read_table(spark, data_dir, "letting_terms"), "listing_id"),
        [tag for tag in tags if tag.tag_id not in (*TERM_IDS, *term_ids)],
        {name: has_term(term_id) for name, term_id in treatments.items()},
    )
    study = Study.from_table(
        materialize(study_df),
        "listing_id",
        "treated_0",
        LABEL,
        excluded=[RENT, "n_tags", *treatments],
    )
    scores = {
        f"{name}_score": score
        for name, score in zip(
            treatments, estimate_propensity_scores(study, list(treatments), balanced)
        )
    }
    scored_df = materialize(study.units.withColumns(scores))

    def analyse_treatment(treatment: str) -> dict[str, DataFrame]:
        scored_study = replace(
            study,
            units=scored_df.withColumnRenamed(f"{treatment}_score", "score"),
            treatment=treatment,
        )
        term_id = F.lit(treatments[treatment]).alias("term_id")
        return {
            report_name: df.select(term_id, "*")
            for report_name, df in _build_reports(scored_study, clip).items()
        }

    results = run_concurrently(
        spark, [partial(analyse_treatment, name) for name in treatments]
    )
    reports = {
        report_name: reduce(
            DataFrame.union, [result[report_name] for result in results]
        )
        for report_name in results[0]
    }
    return outputs.write_all("conditions", **reports)["effects"]


def _build_reports(
    scored_study: Study, clip: tuple[float, float]
) -> dict[str, DataFrame]:
    weights = weighting.weights_by_weighting(scored_study, clip)
    smd_df = materialize(
        balance.compute_standardized_mean_differences(
            balance.compute_arm_moments(scored_study, weights, kinds=["mean"])
        )
    )
    max_smd = (
        smd_df.filter("weighting = 'clipped'").agg(F.max("absolute_smd")).first()[0]
    )
    matching_input_df = scored_study.units.select(
        scored_study.key, scored_study.treatment, scored_study.outcome, "score"
    )
    matched_study = matching.with_matches(scored_study.with_units(matching_input_df))
    has_both_arms = F.count("score") > 0
    raw_means = zip(
        ARMS, weighting.weighted_mean_aggregates(matched_study, weights["none"])
    )
    return {
        "effects": matched_study.units.agg(
            *effects.arm_size_aggregates(matched_study),
            *[
                F.when(has_both_arms, mean).alias(f"raw_{arm}")
                for arm, mean in raw_means
            ],
            *effects.effect_aggregates(matched_study, clip),
            F.lit(max_smd).cast("double").alias("max_smd"),
        ),
        "covariate_balance": smd_df,
        "overlap_histograms": overlap.compute_weight_histogram(
            scored_study, weighting.scores_by_weighting(clip)
        ).withColumnRenamed(scored_study.treatment, "treated"),
    }

"""Jobs that estimate the causal effect of allowing pets on the rent per m².

Listings that allow pets are larger, older and more remote than others, so a naive difference in means
is confounded. These jobs adjust for that with the propensity score and write their diagnostics under
``pets``, because an estimate is only reliable given adequate covariate balance and overlap.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.causal import balance, effects, matching, overlap, weighting
from rentloom.causal.design import has_term, build_study_table
from rentloom.causal.propensity import with_propensity
from rentloom.causal.study import ARMS, Study
from rentloom.features.tables import FeatureTables
from rentloom.functions.sql import column
from rentloom.operators.tags import collect_tags, build_tag_dictionary
from rentloom.settings import LABEL, RENT
from rentloom.sources.schemas import STUDY_TABLE
from rentloom.sources.tables import read_with_stored_schema, read_table, table_path
from rentloom.storage.outputs import Outputs
from rentloom.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maps the study columns for "pets allowed" and "no couples" to their letting term IDs.
STUDY_TERMS = {"pet_allowed": "910101", "single_only": "920202"}

# Maps each class weighting name to whether it gives both arms equal total weight.
CLASS_WEIGHTINGS = {"balanced": True, "none": False}
CLIP_BOUNDS = ((0.0, 1.0), (0.01, 0.99), (0.05, 0.95), (0.1, 0.9))


@dataclass(frozen=True)
class StudyColumns:
    """Column roles in the study table. Any column not named here is a covariate.

    A study derived from listings has no ``study_id`` and uses ``listing_id`` as its key.
    """

    key: str = "study_id"
    treatment: str = "pet_allowed"
    outcome: str = LABEL
    excluded: tuple[str, ...] = (RENT, "single_only", "n_tags")

    def read(self, spark: SparkSession, data_dir: str) -> Study:
        """Read and validate the study table."""
        study_df = read_with_stored_schema(spark, data_dir, STUDY_TABLE)
        key = (
            "listing_id"
            if self.key == "study_id" and self.key not in study_df.columns
            else self.key
        )
        return Study.from_table(
            study_df, key, self.treatment, self.outcome, self.excluded
        )


def pet_study_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pet_tag: str = ""
) -> DataFrame:
    """Build a study table from the training features of unrenovated listings.

    The treatment comes from the ``letting_terms`` table, and listings missing from it are dropped. If the tag
    master has a pet tag instead, pass its ID or name as ``pet_tag``. The study is written to the ``study``
    subdirectory, which the other jobs in this module accept as ``data_dir``. The result omits the per-tag columns.
    """
    tags = collect_tags(build_tag_dictionary(read_table(spark, data_dir, "tag_master")))
    pet_tags = [
        tag
        for tag in tags
        if pet_tag and pet_tag in (tag.tag_id, tag.tag_name_id.removesuffix(tag.tag_id))
    ]
    if pet_tag and len(pet_tags) != 1:
        raise ValueError(
            f"{pet_tag!r} names {len(pet_tags)} tags of the master instead of one"
        )
    outputs = Outputs.of(spark, data_dir, output_dir)
    features = FeatureTables(data_dir, outputs).current("train")
    if pet_tags:
        treatments = {
            "pet_allowed": (
                column(name)
                if (name := pet_tags[0].tag_name_id) in features.columns
                else F.lit(0)
            )
        }
    else:
        features = features.join(
            read_table(spark, data_dir, "letting_terms"), "listing_id"
        )
        treatments = {name: has_term(term_id) for name, term_id in STUDY_TERMS.items()}
    study_df = build_study_table(
        features, [tag for tag in tags if tag not in pet_tags], treatments
    )
    return outputs.write(table_path("study", STUDY_TABLE), study_df).drop(
        *[tag.tag_name_id for tag in tags]
    )


def propensity_scores(
    spark: SparkSession,
    data_dir: str,
    roles: StudyColumns = StudyColumns(),
    balanced: bool = True,
) -> DataFrame:
    """Estimate each listing's propensity to allow pets using logistic regression."""
    scored = with_propensity(roles.read(spark, data_dir), balanced)
    return scored.units.select(column(scored.key), column(scored.treatment), "score")


def pet_effect_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roles: StudyColumns = StudyColumns(),
    balanced: bool = True,
    clip: tuple[float, float] = weighting.DEFAULT_CLIP_BOUNDS,
) -> DataFrame:
    """Estimate the average treatment effect by matching, weighting and clipped weighting from one propensity fit."""
    scored = with_propensity(roles.read(spark, data_dir), balanced)
    matched = matching.with_times_used(matching.with_matches(scored))
    summary = matched.units.agg(
        *effects.arm_size_aggregates(matched), *effects.effect_aggregates(matched, clip)
    )
    tables = {
        "effects": summary,
        **_matching_diagnostics(matched),
        **_weighting_diagnostics(scored, clip),
    }
    return Outputs.of(spark, data_dir, output_dir).write_all("pets/effect", **tables)[
        "effects"
    ]


def pet_matching_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roles: StudyColumns = StudyColumns(),
    balanced: bool = True,
) -> DataFrame:
    """Match each listing to its nearest neighbour in the opposite arm by propensity score."""
    matched = matching.with_times_used(
        matching.with_matches(with_propensity(roles.read(spark, data_dir), balanced))
    )
    outputs = Outputs.of(spark, data_dir, output_dir)
    written_tables = outputs.write_all(
        "pets/matching",
        effect=matching.estimate_matching_effect(matched),
        matched_sample=matching.build_matched_sample(matched),
        **_matching_diagnostics(matched),
    )
    outputs.write_all(
        "pets/matching",
        largest_variance_ratios=written_tables["matched_balance"].filter(
            "ratio_rank <= 10"
        ),
        largest_differences=written_tables["matched_balance"].filter("smd_rank <= 20"),
    )
    log.info("effect by matching: %s", written_tables["effect"].first().asDict())
    outcome_cols = [
        outcome.alias(name)
        for name, outcome in matching.potential_outcomes(matched).items()
    ]
    roles = [column(matched.key), column(matched.treatment)]
    return matched.units.select(
        *roles, "score", "match_id", "match_score", *outcome_cols
    )


def pet_weighting_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roles: StudyColumns = StudyColumns(),
    balanced: bool = True,
    clip: tuple[float, float] = weighting.DEFAULT_CLIP_BOUNDS,
) -> DataFrame:
    """Apply inverse propensity weighting, with and without clipping, and report covariate balance."""
    scored = with_propensity(roles.read(spark, data_dir), balanced)
    written_tables = Outputs.of(spark, data_dir, output_dir).write_all(
        "pets/weighting",
        effects=weighting.estimate_weighting_effects(
            scored, weighting.weights_by_weighting(scored, clip)
        ),
        **_weighting_diagnostics(scored, clip),
    )
    for effect in written_tables["effects"].collect():
        log.info("effect by weighting: %s", effect.asDict())
    join_keys = ["weighting", "covariate"]
    variance_ratios = written_tables["weighted_variance_ratios"].select(
        *join_keys, "variance_ratio"
    )
    return (
        written_tables["covariate_balance"]
        .join(variance_ratios, join_keys)
        .filter("weighting != 'none'")
    )


def pet_effect_sensitivity(
    spark: SparkSession,
    data_dir: str,
    roles: StudyColumns = StudyColumns(),
    class_weightings: Sequence[str] = tuple(CLASS_WEIGHTINGS),
    clip_bounds: Sequence[tuple[float, float]] = CLIP_BOUNDS,
) -> DataFrame:
    """Report the effect, effective sample sizes and maximum imbalance for each class weighting and clip range.

    Each class weighting needs one model fit, and all of its clip ranges share two passes over the units.
    """
    if (
        not class_weightings
        or not clip_bounds
        or not set(class_weightings) <= set(CLASS_WEIGHTINGS)
    ):
        raise ValueError(
            f"give some clip bounds, and class weightings out of {', '.join(CLASS_WEIGHTINGS)}"
        )
    study = roles.read(spark, data_dir)
    tables = [
        _compute_sensitivity(
            with_propensity(study, CLASS_WEIGHTINGS[name]), clip_bounds
        ).select(F.lit(name).alias("class_weighting"), "*")
        for name in class_weightings
    ]
    return reduce(DataFrame.union, tables)


def _compute_sensitivity(
    scored: Study, clip_bounds: Sequence[tuple[float, float]]
) -> DataFrame:
    weights = {
        f"clip{i}": weighting.weights_by_weighting(scored, clip)["clipped"]
        for i, clip in enumerate(clip_bounds)
    }
    row_structs = []
    for (name, weight), (low, high) in zip(weights.items(), clip_bounds):
        treated_mean, untreated_mean = weighting.weighted_mean_aggregates(
            scored, weight
        )
        values = {"weighting": name, "clip_min": float(low), "clip_max": float(high)}
        values |= {
            "mean_treated": treated_mean,
            "mean_untreated": untreated_mean,
            "ate": treated_mean - untreated_mean,
        }
        values |= {
            f"effective_{arm}": size
            for arm, size in zip(
                ARMS, weighting.effective_sample_size_aggregates(scored, weight)
            )
        }
        row_structs.append(
            F.struct(*[F.lit(value).alias(field) for field, value in values.items()])
        )
    estimates = scored.units.agg(F.array(*row_structs).alias("rows")).select(
        F.inline("rows")
    )
    smd_df = balance.compute_standardized_mean_differences(
        balance.compute_arm_moments(scored, weights, kinds=["mean"])
    )
    max_smd_df = smd_df.groupBy("weighting").agg(F.max("absolute_smd").alias("max_smd"))
    return estimates.join(max_smd_df, "weighting", "left").drop("weighting")


def _matching_diagnostics(matched: Study) -> dict[str, DataFrame]:
    return {
        "matched_balance": balance.matched_balance(matched),
        "score_densities": overlap.score_densities(matched),
    }


def _weighting_diagnostics(
    scored: Study, clip: tuple[float, float]
) -> dict[str, DataFrame]:
    moments = materialize(
        balance.compute_arm_moments(
            scored, weighting.weights_by_weighting(scored, clip)
        )
    )
    return {
        "covariate_balance": balance.compute_standardized_mean_differences(moments),
        "weighted_variance_ratios": balance.compute_variance_ratios(moments),
        "overlap_histograms": overlap.compute_weight_histogram(
            scored, weighting.scores_by_weighting(clip)
        ),
    }

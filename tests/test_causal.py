import random

import numpy as np
import pandas as pd
import pytest

from rentloom.causal import balance, matching, newton, overlap, weighting
from rentloom.causal.propensity import estimate_propensity_scores, with_propensity
from rentloom.causal.study import Study
from rentloom.plans import pets
from tests.datasets import COVARIATES, generate_study_rows, write_tables


def make_scored_study(spark, treated, untreated):
    """Build a study from (score, outcome) pairs, using the outcome as the only covariate."""
    rows = [(1, *unit) for unit in treated] + [(0, *unit) for unit in untreated]
    units_df = spark.createDataFrame(
        [(n, *unit) for n, unit in enumerate(rows)],
        "id long, a int, score double, y long",
    )
    return Study(units_df, "id", "a", "y", ["y"])


def load_study_units(data_dir):
    units = (
        pd.read_parquet(f"{data_dir}/pet_study.parquet")
        .set_index("study_id")
        .sort_index()
    )
    return units[np.isfinite(units.floor_area) & units.pet_allowed.isin([0, 1])]


def test_effects_match_hand_computed_values(spark):
    study = make_scored_study(
        spark, [(0.3, 10), (0.8, 20)], [(0.25, 7), (0.6, 12), (0.9, 15)]
    )
    assert tuple(
        matching.estimate_matching_effect(matching.with_matches(study)).first()
    ) == pytest.approx((5, 16, 11.2, 4.8))
    effects = dict(
        weighting.estimate_weighting_effects(
            study, weighting.weights_by_weighting(study)
        )
        .select("weighting", "ate")
        .collect()
    )
    assert effects == pytest.approx(
        {"none": 15 - 34 / 3, "plain": -0.9595, "clipped": -0.9595}, abs=1e-4
    )


def test_balance_matches_hand_computed_values(spark):
    study = make_scored_study(
        spark, [(0.5, 1), (0.5, 2), (0.5, 3)], [(0.5, 2), (0.5, 4), (0.5, 6)]
    )
    arm_moments = balance.compute_arm_moments(
        study, {"plain": weighting.weights_by_weighting(study)["plain"]}
    )
    smd_row = balance.compute_standardized_mean_differences(arm_moments).first()
    assert (smd_row.absolute_smd, smd_row.imbalanced) == (
        pytest.approx(1.2649, abs=1e-4),
        True,
    )
    for centre in (False, True):
        assert balance.compute_variance_ratios(
            arm_moments, centre
        ).first().variance_ratio == pytest.approx(0.25)


def test_matching_and_diagnostics_agree_with_brute_force(spark, as_on_cluster):
    """Use few treated units so some partitions have none, and scores in multiples of 1/64 to produce exact ties."""
    rng = random.Random(0)
    treated = [(score / 64, rng.randrange(99)) for score in (3, 3, 5, 40, 62)]
    study = make_scored_study(
        spark,
        treated,
        [(rng.randrange(1, 64) / 64, rng.randrange(99)) for _ in range(300)],
    )
    matched_study = matching.with_times_used(matching.with_matches(study))
    units = matched_study.units.collect()
    for unit in units:
        opposite_arm = [other for other in units if other.a != unit.a]
        nearest = min(
            opposite_arm, key=lambda other: (abs(other.score - unit.score), other.id)
        )
        assert (unit.match_id, unit.match_score, unit.match_outcome) == (
            nearest.id,
            nearest.score,
            nearest.y,
        )
        assert unit.times_used == sum(
            other.match_id == unit.id for other in opposite_arm
        )

    sample = matching.build_matched_sample(matched_study).toPandas()
    assert sample.treatment.value_counts().to_dict() == {0: 305, 1: 305}
    variances = sample.groupby("treatment").y.var()
    assert balance.matched_balance(
        matched_study
    ).first().variance_ratio == pytest.approx(variances[1] / variances[0])

    kde = (
        overlap.score_densities(matched_study)
        .where("stage = 'after' AND treatment = 1")
        .orderBy("grid_no")
        .toPandas()
    )
    scores = sample[sample.treatment == 1].propensity_score.to_numpy()
    bandwidth = scores.std(ddof=1) * len(scores) ** -0.2 / 2
    grid = np.linspace(scores.min() - 3 * bandwidth, scores.max() + 3 * bandwidth, 200)
    density = np.exp(-(((grid[:, None] - scores) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(
        kde[["grid_score", "density"]], np.c_[grid, density], atol=1e-9
    )


def test_histogram_bins_include_lower_edge(spark):
    study = make_scored_study(spark, [(n / 20, 0) for n in range(1, 21)], [])
    histogram_df = overlap.compute_weight_histogram(
        study, weighting.scores_by_weighting()
    ).orderBy("bin_no")
    assert histogram_df.count() == 80
    assert [
        row.n_units
        for row in histogram_df.where("weighting = 'plain' AND a = 1").collect()
    ] == [0, *[1] * 18, 2]


@pytest.mark.parametrize("balanced", [True, False])
def test_propensity_scores_minimize_penalized_loss(spark, awkward_dir, balanced):
    """At the optimum, weighted residuals sum to 0 and their dot products with the covariates equal the coefficients."""
    units = load_study_units(awkward_dir)
    scored = pets.propensity_scores(spark, awkward_dir, balanced=balanced).toPandas()
    p = scored.set_index("study_id").score.sort_index().to_numpy()
    x = (units[COVARIATES] - units[COVARIATES].mean()).to_numpy()
    treatment = units.pet_allowed.to_numpy()
    residual = (treatment - p) * (
        len(treatment) / 2 / np.bincount(treatment)[treatment] if balanced else 1
    )
    scale = np.maximum(x.std(axis=0), 1)
    coefficients = (
        np.linalg.lstsq(np.c_[x / scale, np.ones(len(treatment))], np.log(p / (1 - p)))[
            0
        ][:-1]
        / scale
    )
    assert residual.sum() == pytest.approx(0, abs=1e-8)
    np.testing.assert_allclose((residual @ x - coefficients) / scale, 0, atol=1e-8)


def test_fit_converges_under_perfect_separation(spark):
    df = spark.range(40).selectExpr(
        "id", "int(id < 10) AS a", "0 AS y", "id * 1e6 AS x"
    )
    units = with_propensity(Study.from_table(df, "id", "a", "y")).units.collect()
    assert [unit.score for unit in units] == pytest.approx(
        [unit.a for unit in units], abs=1e-6
    )


@pytest.mark.parametrize(
    ("x", "complaint"),
    [("'text'", "not numeric: x"), ("nullif(id, 1)", "have nulls: x")],
)
def test_rejects_non_numeric_or_null_covariates(spark, x, complaint):
    df = spark.range(4).selectExpr("id", "id % 2 AS a", "id AS y", f"{x} AS x")
    with pytest.raises(ValueError, match=complaint):
        Study.from_table(df, "id", "a", "y")
    assert Study.from_table(df, "id", "a", "y", excluded=["x"]).covariates == []


def test_recovers_simulated_treatment_effect(spark, tmp_path):
    rng = np.random.default_rng(0)
    size = rng.normal(0, 1, 8000)
    pet_allowed = (rng.random(8000) < 1 / (1 + np.exp(1 - size))).astype(int)
    rent = 2000 + 300 * size + 100 * pet_allowed + rng.normal(0, 20, 8000)
    pd.DataFrame(
        {"no.": range(8000), "ペット可": pet_allowed, "rent": rent, "size.m²": size}
    ).to_parquet(tmp_path / "pet_study.parquet")
    study_columns = pets.StudyColumns("no.", "ペット可", "rent", ())
    effect = pets.pet_effect_job(
        spark, str(tmp_path), str(tmp_path / "out"), study_columns, balanced=False
    ).first()
    assert rent[pet_allowed == 1].mean() - rent[pet_allowed == 0].mean() > 300
    assert (effect.matching_ate, effect.ipw_ate, effect.clipped_ate) == pytest.approx(
        (100,) * 3, abs=20
    )
    assert {path.name for path in (tmp_path / "out/pets/effect").iterdir()} == {
        "effects",
        "matched_balance",
        "score_densities",
        "covariate_balance",
        "weighted_variance_ratios",
        "overlap_histograms",
    }


def test_matching_study_selects_nearest_neighbor_by_reported_score(spark, awkward_dir):
    actual = (
        pets.pet_matching_study(spark, awkward_dir)
        .toPandas()
        .set_index("study_id")
        .sort_index()
    )
    outcome = load_study_units(awkward_dir).money_per_1m2
    arm = actual.pet_allowed.to_numpy()
    score = actual.score.to_numpy()
    distances = np.where(arm[:, None] == arm, np.inf, abs(score[:, None] - score))
    assert list(actual.match_id) == list(actual.index[distances.argmin(axis=1)])
    assert list(actual.outcome_treated) == list(
        np.where(arm, outcome, outcome[actual.match_id])
    )


def test_weighting_study_matches_numpy(spark, sample_dir):
    units = load_study_units(sample_dir)
    p = (
        pets.propensity_scores(spark, sample_dir)
        .toPandas()
        .set_index("study_id")
        .score.clip(0.05, 0.95)
    )
    actual = (
        pets.pet_weighting_study(spark, sample_dir)
        .toPandas()
        .set_index(["weighting", "covariate"])
    )
    arms = [
        (units.land_price[units.pet_allowed == arm], 1 / probability)
        for arm, probability in ((1, p), (0, 1 - p))
    ]
    means = [np.average(x, weights=w[x.index]) for x, w in arms]
    variances = [np.average((x - x.mean()) ** 2, weights=w[x.index]) for x, w in arms]
    smd = abs(means[0] - means[1]) / np.sqrt(np.mean([x.var() for x, _ in arms]))
    assert len(actual) == 40
    assert list(actual.loc["clipped", "land_price"]) == pytest.approx(
        [*means, smd, smd > 0.1, variances[0] / variances[1]]
    )


def test_empty_arm_returns_null_estimates(spark, tmp_path):
    rows = [
        {**row, "pet_allowed": 0, "floor_area": 20.0}
        for row in generate_study_rows(random.Random(0), 9)
    ]
    effect = pets.pet_effect_job(spark, write_tables(tmp_path, pet_study=rows)).first()
    assert tuple(effect) == (0, 9, *[None] * 9)


def test_sensitivity_matches_pandas_and_individual_studies(spark, sample_dir):
    sensitivity = (
        pets.pet_effect_sensitivity(spark, sample_dir)
        .toPandas()
        .set_index(["class_weighting", "clip_min"])
    )
    assert len(sensitivity) == 8 and sensitivity.ate["none", 0.1] not in (
        sensitivity.ate["none", 0.0],
        sensitivity.ate["balanced", 0.1],
    )
    units = load_study_units(sample_dir)
    scores = (
        pets.pet_matching_study(spark, sample_dir, balanced=False)
        .toPandas()
        .set_index("study_id")
        .score
    )
    assert scores.mean() == pytest.approx(units.pet_allowed.mean(), abs=1e-4)
    treated = units[units.pet_allowed == 1]
    weights = 1 / scores[treated.index].clip(0.1, 0.9)
    row = sensitivity.loc["none", 0.1]
    assert row.mean_treated == pytest.approx(
        np.average(treated.money_per_1m2, weights=weights)
    )
    assert row.effective_treated == pytest.approx(
        weights.sum() ** 2 / (weights**2).sum()
    )
    options = {"balanced": False, "clip": (0.1, 0.9)}
    assert pets.pet_effect_job(
        spark, sample_dir, **options
    ).first().clipped_ate == pytest.approx(row.ate)
    covariate_balance = (
        pets.pet_weighting_study(spark, sample_dir, **options)
        .where("weighting = 'clipped'")
        .toPandas()
    )
    assert covariate_balance.absolute_smd.max() == pytest.approx(row.max_smd)


@pytest.mark.parametrize("n_units", [0, 9])
def test_sensitivity_with_empty_arm_returns_clip_bounds_and_null_estimates(
    spark, tmp_path, n_units
):
    data_dir = write_tables(
        tmp_path,
        pet_study=[
            {**row, "pet_allowed": 1}
            for row in generate_study_rows(random.Random(3), n_units)
        ],
    )
    rows = pets.pet_effect_sensitivity(
        spark, data_dir, class_weightings=["none"], clip_bounds=[(0.2, 0.8)]
    ).collect()
    assert rows == [("none", 0.2, 0.8, *[None] * 6)]


def test_pet_tag_in_tag_master_takes_precedence_over_letting_terms(spark, tmp_path):
    listing = {"building_id": "a", "money_room": 50_000, "unit_area": 20.0}
    data_dir = write_tables(
        tmp_path,
        train_listings=[
            {**listing, "listing_id": 1, "statuses": "120301"},
            {**listing, "listing_id": 2},
        ],
        tag_master=[{"tag_id": "120301", "tag_name": "ペット可"}],
        letting_terms=[
            {"listing_id": 2, "term_tag_id": pets.STUDY_TERMS["pet_allowed"]}
        ],
    )
    for pet_tag, expected in {"ペット可": {1: 1, 2: 0}, "": {2: 1}}.items():
        study_df = pets.pet_study_build(spark, data_dir, pet_tag=pet_tag)
        assert dict(study_df.select("listing_id", "pet_allowed").collect()) == expected


def test_high_dimensional_fit_converges_with_memory_linear_in_covariates():
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [np.ones(3000), rng.normal(size=(3000, 1500)) + rng.normal(size=(3000, 1))]
    )
    treated = rng.random(3000) < 1 / (1 + np.exp(-x[:, 1]))
    ridge = np.append(0, np.full(1500, 50.0))
    solver = newton.minimize_log_loss(ridge, len(x))
    sums = None
    max_length = 0
    with pytest.raises(StopIteration) as exc_info:
        while True:
            sums = solver.send(sums).sums(x, treated, np.ones(len(x)))
            max_length = max(max_length, len(sums))
    beta = exc_info.value.value
    assert (
        np.abs((1 / (1 + np.exp(-x @ beta)) - treated) @ x + ridge * beta).max() < 1e-6
    )
    assert max_length <= (newton.BLOCK_WIDTH + 1) * len(beta)


def test_batched_conjugate_gradient_fit_matches_individual_fits(spark, monkeypatch):
    df = spark.range(400, numPartitions=2).selectExpr(
        "id",
        "1e5 * sin(id) AS u",
        "id % 3 AS v",
        "int(sin(id) + cos(id * id) > 0.5) AS a",
        "int(id % 9 < 2) AS b",
    )
    study = Study(df.selectExpr("*", "0 AS nobody"), "id", "a", "id", ["u", "v"])
    individual_scores = [
        estimate_propensity_scores(study, [treatment])[0] for treatment in ("a", "b")
    ]
    monkeypatch.setattr(newton, "BLOCK_WIDTH", 2)
    score_a, empty_arm_score, score_b = estimate_propensity_scores(
        study, ["a", "nobody", "b"]
    )
    scores = np.array(
        df.select(*individual_scores, score_a, score_b, empty_arm_score).collect(),
        float,
    )
    np.testing.assert_allclose(scores[:, :2], scores[:, 2:4], rtol=1e-9)
    assert np.isnan(scores[:, 4]).all()

"""Compare letting condition effects with a NumPy/pandas reference computed from the stored feature table."""

import numpy as np
import pandas as pd
import pytest

from rentloom.causal.design import NUMERIC_COVARIATES
from rentloom.plans.conditions import letting_condition_effects


def reference_propensity_scores(covariates, treated):
    x = np.column_stack([np.ones(len(treated)), covariates - covariates.mean(axis=0)])
    weight = np.where(treated, 1 / treated.mean(), 1 / (1 - treated.mean())) / 2
    beta = np.zeros(x.shape[1])
    ridge = np.diag(np.append(0, np.ones(x.shape[1] - 1)))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * weight * p * (1 - p)) @ x + ridge,
            (weight * (p - treated)) @ x + ridge @ beta,
        )
    return p


def test_condition_effects_match_reference(spark, sample_dir, tmp_path):
    term_ids = ["910101", "950503", "no such term"]
    actual = (
        letting_condition_effects(spark, sample_dir, str(tmp_path), term_ids)
        .toPandas()
        .set_index("term_id")
    )

    listings = pd.read_parquet(tmp_path / "features/train_seed435_ver56").dropna(
        subset="money_per_1m2"
    )
    listings = listings[
        listings.filter(regex="^re(form|novation).*date$").isna().all(axis=1)
    ]
    listings = listings.merge(
        pd.read_parquet(f"{sample_dir}/letting_terms.parquet")
    ).sort_values("listing_id")
    tag_master = pd.read_parquet(f"{sample_dir}/tag_master.parquet")
    numeric_covariates = listings[list(NUMERIC_COVARIATES)]
    tags = listings.filter(tag_master.tag_name + tag_master.tag_id)
    x = np.column_stack(
        [
            numeric_covariates.fillna(numeric_covariates.mean()),
            numeric_covariates.isna(),
            tags,
        ]
    ).astype(float)
    y = listings.money_per_1m2.to_numpy()
    for term_id in term_ids[:2]:
        treated = listings.term_tag_id.fillna("").str.contains(term_id).to_numpy(bool)
        arms, p = (treated, ~treated), reference_propensity_scores(x, treated)
        matches = np.where(
            treated[:, None] == treated, np.inf, np.abs(p[:, None] - p).round(12)
        ).argmin(axis=1)
        ipw_weights, clipped_weights = (
            1 / np.where(treated, score, 1 - score) for score in (p, p.clip(0.05, 0.95))
        )
        means = [[np.where(arm, y, y[matches]).mean() for arm in arms]]
        means += [
            [np.average(y[arm], weights=weights[arm]) for arm in arms]
            for weights in (ipw_weights, clipped_weights)
        ]
        x_mean_treated, x_mean_untreated = (
            np.average(x[arm], axis=0, weights=clipped_weights[arm]) for arm in arms
        )
        pooled_std = np.sqrt(sum(x[arm].var(axis=0, ddof=1) for arm in arms) / 2)
        expected = [*(arm.sum() for arm in arms), *(y[arm].mean() for arm in arms)]
        expected += [
            value
            for y_treated, y_untreated in means
            for value in (y_treated, y_untreated, y_treated - y_untreated)
        ]
        expected.append(
            (
                np.abs(x_mean_treated - x_mean_untreated)[pooled_std > 0]
                / pooled_std[pooled_std > 0]
            ).max()
        )
        assert list(actual.loc[term_id]) == pytest.approx(expected)
    assert (
        list(actual.loc["no such term"][:2]) == [0, len(y)]
        and actual.loc["no such term"][2:].isna().all()
    )

    balance = pd.read_parquet(tmp_path / "conditions/covariate_balance")
    assert (
        list(balance.groupby(["term_id", "weighting"]).covariate.nunique())
        == [x.shape[1]] * 9
    )
    assert (balance.imbalanced == (balance.absolute_smd > 0.1)).all()
    histograms = pd.read_parquet(tmp_path / "conditions/overlap_histograms").query(
        "weighting == 'plain' and treated == 1"
    )
    assert (
        histograms.groupby("term_id").n_units.sum().to_dict()
        == actual.n_treated.to_dict()
    )

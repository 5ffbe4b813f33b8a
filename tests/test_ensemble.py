"""Test the ensemble jobs in execution order, using a shared output directory."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest
from rentloom.plans import pets

METHODS = ["categorical", "subsampled", "deep"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("ensemble")


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def test_treatment_falls_back_to_letting_terms_without_pet_tag(
    spark, sample_dir, folder
):
    study = (
        pets.pet_study_build(spark, sample_dir, str(folder))
        .toPandas()
        .set_index("listing_id")
    )
    terms = (
        pd.read_parquet(f"{sample_dir}/letting_terms.parquet")
        .set_index("listing_id")
        .term_tag_id
    )
    assert list(study.pet_allowed) == [
        "910101" in (tag_ids or "") for tag_ids in terms[study.index]
    ]
    assert list(study.single_only) == [
        "920202" in (tag_ids or "") for tag_ids in terms[study.index]
    ]
    assert (
        0.1 < study.pet_allowed.mean() < 0.4
        and np.isfinite(study.to_numpy(float)).all()
    )

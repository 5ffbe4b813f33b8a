"""Jobs that cross-validate, score and blend the group-mean baselines used to benchmark trained models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.models.baseline import BASELINE_METHODS, BaselineModels
from rentloom.models.blending import (
    blend_summary,
    final_rent,
    total_rent,
    with_ensemble,
)
from rentloom.models.evaluation import (
    one_row_per_method,
    scores_by_fold,
    worst_buildings,
)
from rentloom.models.oof import OofFiles, prediction_column
from rentloom.operators.buildings import with_price_level
from rentloom.operators.cleaning import compute_floor_plan_medians, with_room_area
from rentloom.operators.folds import with_fold
from rentloom.plans.inputs import read_labelled, read_test
from rentloom.settings import EXPERIMENT, LABEL, RENT, Experiment
from rentloom.storage.outputs import Outputs
from rentloom.storage.scratch import materialize

METHOD_NAMES = tuple(BASELINE_METHODS)
BASELINE_WEIGHTS = {"plan": 0.3, "town": 0.5, "structure": 0.2}


def _fit_baselines(
    spark: SparkSession, data_dir: str, experiment: Experiment
) -> tuple[DataFrame, BaselineModels]:
    """Return the labelled listings, cleaned once and materialized, and the baseline models fitted on them."""
    group_columns = [name for names in BASELINE_METHODS.values() for name in names]
    labelled_df = with_fold(read_labelled(spark, data_dir), experiment)
    train_df = materialize(
        labelled_df.select(
            "listing_id",
            "building_id",
            "fold",
            RENT,
            "room_area",
            LABEL,
            *group_columns,
        )
    )
    return train_df, BaselineModels.fit(train_df, experiment.n_folds)


def _predict_out_of_fold(
    spark: SparkSession, data_dir: str, experiment: Experiment
) -> DataFrame:
    train_df, models = _fit_baselines(spark, data_dir, experiment)
    return models.out_of_fold(train_df)


def baseline_oof_predictions(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Predict every labelled listing from the out-of-fold means by floor plan, by town and by structure."""
    predictions = one_row_per_method(
        _predict_out_of_fold(spark, data_dir, experiment), METHOD_NAMES
    )
    return predictions.select("listing_id", "method_name", "fold", LABEL, "prediction")


def oof_align_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = EXPERIMENT,
) -> DataFrame:
    """Write each baseline's out-of-fold predictions under ``oof`` and join them back to the listings."""
    train_df, models = _fit_baselines(spark, data_dir, experiment)
    oof_files = OofFiles(Outputs.of(spark, data_dir, output_dir), experiment)
    oof_files.write(models.out_of_fold(train_df), METHOD_NAMES)
    total_rent_columns = {
        f"{name}_pred_money_room": F.col(prediction_column(name)) * F.col("room_area")
        for name in METHOD_NAMES
    }
    return oof_files.align(train_df, METHOD_NAMES).withColumns(total_rent_columns)


def rmse_score(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Compute each baseline's RMSE on rent per m² and on total rent, per fold and overall (fold -1)."""
    return scores_by_fold(
        one_row_per_method(
            _predict_out_of_fold(spark, data_dir, experiment), METHOD_NAMES
        )
    )


def blend_weights(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Find the blend weights for the three baselines that minimize the error on total rent."""
    return blend_summary(
        _predict_out_of_fold(spark, data_dir, experiment), METHOD_NAMES
    )


def worst_predicted_buildings(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = EXPERIMENT,
    method: str = "town",
    top: int = 20,
) -> DataFrame:
    """Find the buildings that contribute most to a baseline's cross-validated error on total rent."""
    return worst_buildings(
        _predict_out_of_fold(spark, data_dir, experiment),
        prediction_column(method),
        top,
    )


def weighted_ensemble(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = EXPERIMENT,
    weights: Mapping[str, float] = BASELINE_WEIGHTS,
) -> DataFrame:
    """Predict rent per m² for the test listings as a weighted sum of the baselines' fold-averaged predictions."""
    _, models = _fit_baselines(spark, data_dir, experiment)
    predictions = with_ensemble(
        models.fold_average(read_test(spark, data_dir)), weights
    )
    return predictions.select(
        "listing_id", *[f"{name}_pred" for name in METHOD_NAMES], "pred"
    )


def prior_blend(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Convert the baseline predictions to total rents, both alone and blended 50/50 with the building's price level."""
    train_df, models = _fit_baselines(spark, data_dir, experiment)
    listings = read_test(spark, data_dir)
    enriched_df = with_room_area(
        with_price_level(listings, train_df), compute_floor_plan_medians(listings)
    )
    return with_ensemble(models.fold_average(enriched_df), BASELINE_WEIGHTS).select(
        "listing_id",
        total_rent("pred").alias("pred_room_money"),
        total_rent("money_per_1m2_mean_building").alias(
            "room_money_from_building_mean1m2"
        ),
        final_rent(1, 0).alias("submit_pred"),
        final_rent(0.5, 0.5).alias("submit_pred_even"),
    )

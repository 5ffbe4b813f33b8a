"""Cross-validation folds grouped by building, to prevent target leakage between flats in the same building."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.moments import weighted_variance
from rentloom.functions.months import is_valid_month
from rentloom.functions.sql import create_cross_product_df
from rentloom.operators.ordering import with_global_row_number
from rentloom.settings import EXPERIMENT, LABEL, Experiment


def _hash_building_id(experiment: Experiment) -> Column:
    return F.md5(F.concat(F.lit(f"{experiment.seed}:"), "building_id"))


def with_fold(listings: DataFrame, experiment: Experiment = EXPERIMENT) -> DataFrame:
    """Add ``fold`` by hashing the seed and building id. Needs no shuffle and is stable as new data arrives."""
    hash_value = F.conv(F.substring(_hash_building_id(experiment), 1, 8), 16, 10).cast(
        "long"
    )
    return listings.withColumn("fold", (hash_value % experiment.n_folds).cast("int"))


def assign_balanced_folds(
    listings: DataFrame, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Return each building's fold, assigned round-robin in hash order so sizes differ by at most one building."""
    buildings = (
        listings.filter("building_id IS NOT NULL").groupBy("building_id").count()
    )
    numbered = with_global_row_number(
        buildings.withColumn("digest", _hash_building_id(experiment)),
        ["digest", "building_id"],
        "place",
    )
    return numbered.selectExpr(
        "building_id",
        "count AS n_listings",
        f"int((place - 1) % {experiment.n_folds}) AS fold",
    )


def split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for a fold."""
    return df.filter(f"fold != {fold}"), df.filter(f"fold = {fold}")


def split_by_month(
    listings: DataFrame, holdout_from: int
) -> tuple[DataFrame, DataFrame]:
    """Split listings into those before ``holdout_from`` and the rest, dropping any without a valid month."""
    dated = listings.filter(is_valid_month(F.col("target_ym")))
    return dated.filter(F.col("target_ym") < holdout_from), dated.filter(
        F.col("target_ym") >= holdout_from
    )


def describe_splits(
    labelled: DataFrame, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Compute the size and label statistics of each fold's training and validation sets.

    The listings are scanned once and pre-aggregated by building, then those statistics are pooled for each set.
    """
    building_stats = labelled.groupBy("building_id").agg(
        F.count(LABEL).alias("n"),
        F.avg(LABEL).alias("mean"),
        F.var_pop(LABEL).alias("variance"),
    )
    split_assignments = (
        with_fold(building_stats, experiment)
        .withColumnRenamed("fold", "own_fold")
        .withColumn("fold", F.explode(F.lit(list(experiment.folds))))
        .withColumn("side", F.expr("if(fold = own_fold, 'valid', 'train')"))
    )
    all_splits = create_cross_product_df(
        labelled.sparkSession, fold=experiment.folds, side=["train", "valid"]
    )
    n = F.sum("n")
    sum_of_squares = F.expr("sum(n * variance)") + n * weighted_variance(
        F.col("mean"), F.col("n")
    )
    return (
        split_assignments.unionByName(all_splits, allowMissingColumns=True)
        .groupBy("fold", "side")
        .agg(
            F.coalesce(n, F.lit(0)).alias("n_listings"),
            F.count("building_id").alias("n_buildings"),
            F.expr("try_divide(sum(n * mean), sum(n)) AS label_mean"),
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("label_stddev"),
        )
    )

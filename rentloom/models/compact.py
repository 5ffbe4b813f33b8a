"""The compact rent model, which uses only a listing's own cleaned columns as features."""

from pyspark.sql import DataFrame

from rentloom.models.methods import CATEGORICAL, Budget
from rentloom.models.store import ModelStore
from rentloom.models.training import Trainer
from rentloom.operators.cleaning import clean_training_listings
from rentloom.operators.folds import with_fold
from rentloom.settings import EXPERIMENT, LABEL, Experiment
from rentloom.storage.outputs import Outputs
from rentloom.storage.scratch import materialize

COMPACT_FEATURES = (
    "room_area",
    "buildings_age",
    "floor_count",
    "room_floor",
    "walk_distance1",
    "money_kyoueki",
    "bukken_type",
    "lon",
    "lat",
    *CATEGORICAL.categorical,
)
HOLDOUT_FOLD = 0


def create_compact_trainer(
    listings: DataFrame,
    rules: DataFrame,
    budget: Budget,
    experiment: Experiment = EXPERIMENT,
) -> Trainer:
    """Clean and materialize the raw training listings, and return a trainer for ``COMPACT_FEATURES``."""
    cleaned_df = with_fold(clean_training_listings(listings, rules), experiment)
    train_df = materialize(
        cleaned_df.select("listing_id", "fold", LABEL, *COMPACT_FEATURES)
    )
    return Trainer(train_df, COMPACT_FEATURES, budget, experiment)


def create_compact_store(
    outputs: Outputs, experiment: Experiment = EXPERIMENT
) -> ModelStore:
    """Create the compact model store, in a separate subfolder to avoid name collisions with ensemble models."""
    return ModelStore(outputs, experiment, subfolder="compact_models")

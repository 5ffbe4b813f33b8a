"""Group-mean baseline rent models that trained models must outperform."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.models.oof import prediction_column
from rentloom.operators.encoding import FoldMeans, select_other_folds
from rentloom.settings import LABEL

# Grouping columns for each baseline method.
BASELINE_METHODS = {
    "plan": ("floor_plan_code",),
    "town": ("addr1_1", "addr1_2"),
    "structure": ("building_structure",),
}


@dataclass(frozen=True)
class BaselineModels:
    """One model per method and fold, each predicting the group's out-of-fold mean label.

    Groups with no out-of-fold labels fall back to the global out-of-fold mean, then to 0.
    """

    methods: Sequence[str]
    means: FoldMeans
    fallbacks: Sequence[float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        n_folds: int,
        methods: Mapping[str, Sequence[str]] = BASELINE_METHODS,
    ) -> "BaselineModels":
        """Fit all models in a single pass over listings that have ``fold`` and label columns."""
        label_stats_df = labelled_df.withColumns(
            {
                "n_labels": F.expr(f"int({LABEL} IS NOT NULL)"),
                "label_sum": F.col(LABEL).cast("double"),
            }
        )
        means = FoldMeans.fit(label_stats_df, {**methods, "overall": ()}, n_folds)
        overall_row = means.means("overall", select_other_folds(n_folds)).first()
        return cls(
            list(methods),
            means,
            [
                mean or 0.0
                for mean in (overall_row.overall if overall_row else [None] * n_folds)
            ],
        )

    def out_of_fold(self, labelled_df: DataFrame) -> DataFrame:
        """Add ``<method>_predictions``, each from the model that held out the row's ``fold``."""
        columns = {
            prediction_column(method): F.expr(self._predict(method, "fold"))
            for method in self.methods
        }
        return self._with_means(labelled_df).withColumns(columns).drop(*self.methods)

    def fold_average(self, listings: DataFrame) -> DataFrame:
        """Add ``<method>_pred``, the unweighted mean of the method's per-fold predictions."""
        folds = range(self.means.n_folds)
        columns = {
            f"{method}_pred": F.expr(
                " + ".join(self._predict(method, fold) for fold in folds)
            )
            / len(folds)
            for method in self.methods
        }
        return self._with_means(listings).withColumns(columns).drop(*self.methods)

    def _with_means(self, df: DataFrame) -> DataFrame:
        return self.means.attach(
            df, self.methods, select_other_folds(self.means.n_folds)
        )

    def _predict(self, method: str, fold: int | str) -> str:
        fallbacks_sql = ", ".join(f"{mean}D" for mean in self.fallbacks)
        return f"coalesce({method}[{fold}], array({fallbacks_sql})[{fold}])"

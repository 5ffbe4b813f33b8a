"""Mean labels per category and fold, for target encoding and for group-mean models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import join_lookups
from rentloom.settings import LABEL
from rentloom.storage.scratch import materialize, with_size_statistics

UNSEEN_CATEGORY_VALUE = -1.0

# For each fold, the folds whose labels it may use.
SourceFolds = Sequence[Sequence[int]]


def select_other_folds(n_folds: int) -> SourceFolds:
    """Return all other folds as the source folds of each fold."""
    return [
        [other for other in range(n_folds) if other != fold] for fold in range(n_folds)
    ]


def select_last_fold(n_folds: int) -> SourceFolds:
    """Return only the highest-numbered other fold as the source of each fold (legacy behaviour)."""
    return [other_folds[-1:] for other_folds in select_other_folds(n_folds)]


def label_total_aggregates(target: str = LABEL) -> list[Column]:
    """Return the ``n_labels`` and ``label_sum`` aggregate expressions used to fit ``FoldMeans``."""
    return [
        F.count(target).alias("n_labels"),
        F.sum(F.col(target).cast("double")).alias("label_sum"),
    ]


@dataclass(frozen=True)
class FoldMeans:
    """Per-fold label counts and sums for several named grouping sets. Null is treated as a regular key value.

    The totals are additive, so the mean over any subset of folds can be computed from this one table.
    """

    totals: DataFrame
    groupings: Mapping[str, Sequence[str]]
    n_folds: int

    @classmethod
    def fit(
        cls, df: DataFrame, groupings: Mapping[str, Sequence[str]], n_folds: int
    ) -> "FoldMeans":
        """Aggregate all groupings in a single pass. ``df`` must have ``fold``, ``n_labels`` and ``label_sum``."""
        keys = _distinct_grouping_keys(groupings)
        fold_sums = [
            F.expr(f"sum(if(fold = {fold}, coalesce({name}, 0), 0)) AS {name}_{fold}")
            for name in ("n_labels", "label_sum")
            for fold in range(n_folds)
        ]
        grouped = df.groupingSets(
            [list(columns) for columns in groupings.values()], *keys
        )
        return cls(
            materialize(grouped.agg(F.grouping_id().alias("grouping_no"), *fold_sums)),
            groupings,
            n_folds,
        )

    def means(self, name: str, source_folds: SourceFolds) -> DataFrame:
        """Return one row per group, with an array column ``name`` holding one mean per ``source_folds`` entry."""
        keys = self.groupings[name]
        grouping_id = int(
            "".join(
                "0" if key in keys else "1"
                for key in _distinct_grouping_keys(self.groupings)
            ),
            2,
        )

        def sum_sql(column: str, folds: Sequence[int]) -> str:
            return " + ".join(f"{column}_{fold}" for fold in folds)

        means = [
            f"try_divide({sum_sql('label_sum', folds)}, {sum_sql('n_labels', folds)})"
            for folds in source_folds
        ]
        groups = self.totals.filter(f"grouping_no = {grouping_id}")
        return with_size_statistics(
            groups.selectExpr(*keys, f"array({', '.join(means)}) AS {name}")
        )

    def attach(
        self, df: DataFrame, names: Sequence[str], source_folds: SourceFolds
    ) -> DataFrame:
        """Join the array of means for each named grouping. Unseen groups get null."""
        return join_lookups(
            df,
            [(self.means(name, source_folds), self.groupings[name]) for name in names],
        )


def _distinct_grouping_keys(groupings: Mapping[str, Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(key for keys in groupings.values() for key in keys))


def encoding_column_name(category: str) -> str:
    """Return the name of the target encoding column for a categorical column."""
    return f"target_encoding_{category}"


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes high-cardinality categories as their mean label, falling back to ``UNSEEN_CATEGORY_VALUE``."""

    means: FoldMeans

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Sequence[str], n_folds: int
    ) -> "TargetEncoder":
        """Fit the encoder. ``df`` must have the categorical columns, ``fold``, ``n_labels`` and ``label_sum``."""
        return cls(
            FoldMeans.fit(
                df, {encoding_column_name(name): [name] for name in categories}, n_folds
            )
        )

    def encode_training(
        self, df: DataFrame, source_folds: SourceFolds | None = None
    ) -> DataFrame:
        """Encode training rows out-of-fold, by default using the labels of all folds except the row's ``fold``."""
        return self._encode(
            df, source_folds or select_other_folds(self.means.n_folds), "fold"
        )

    def encode_new(self, df: DataFrame) -> DataFrame:
        """Encode rows that were not used for fitting, using the labels of all folds."""
        return self._encode(df, [range(self.means.n_folds)], "0")

    def _encode(
        self, df: DataFrame, source_folds: SourceFolds, index_sql: str
    ) -> DataFrame:
        names = list(self.means.groupings)
        encodings = {
            name: F.expr(f"coalesce({name}[{index_sql}], {UNSEEN_CATEGORY_VALUE}D)")
            for name in names
        }
        return self.means.attach(df, names, source_folds).withColumns(encodings)

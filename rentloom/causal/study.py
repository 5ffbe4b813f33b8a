"""An observational study: units with a binary treatment, an outcome and numeric covariates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import FractionalType, NumericType

from rentloom.functions.sql import column, quoted
from rentloom.operators.profiling import count_nulls
from rentloom.sources.tables import require_columns

# Maps each arm name to its value in the treatment column.
ARMS = {"treated": 1, "untreated": 0}


@dataclass(frozen=True)
class Study:
    """A DataFrame of units and the roles of its columns. Scoring and matching add columns to ``units``."""

    units: DataFrame
    key: str
    treatment: str
    outcome: str
    covariates: Sequence[str]

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        key: str,
        treatment: str,
        outcome: str,
        excluded: Sequence[str] = (),
    ) -> "Study":
        """Create a study with all remaining columns as covariates, validating that the data is numeric and non-null.

        Rows are kept only if the treatment is 0 or 1 and no covariate is NaN or infinite.
        """
        require_columns(df, [key, treatment, outcome], "the study table")
        covariates = [
            name
            for name in df.columns
            if name not in {key, treatment, outcome, *excluded}
        ]
        dtypes = {field.name: field.dataType for field in df.schema}
        if non_numeric_cols := [
            name
            for name in (treatment, outcome, *covariates)
            if not isinstance(dtypes[name], NumericType)
        ]:
            raise ValueError(
                f"these study columns are not numeric: {', '.join(non_numeric_cols)}"
            )
        valid_treatment_df = df.filter(column(treatment).isin(0, 1))
        _require_no_nulls(
            valid_treatment_df.selectExpr(*map(quoted, (key, outcome, *covariates)))
        )
        fractional_cols = [
            quoted(name)
            for name in covariates
            if isinstance(dtypes[name], FractionalType)
        ]
        is_finite_sql = (
            " AND ".join(f"abs({name}) < double('inf')" for name in fractional_cols)
            or "true"
        )
        return cls(
            valid_treatment_df.filter(is_finite_sql),
            key,
            treatment,
            outcome,
            covariates,
        )

    @property
    def is_treated(self) -> Column:
        """Whether a unit is in the treated arm."""
        return column(self.treatment) == 1

    def with_units(self, units_df: DataFrame) -> "Study":
        """Return a copy of the study with ``units`` replaced, typically to add columns."""
        return replace(self, units=units_df)


def _require_no_nulls(df: DataFrame) -> None:
    # With predicate pushdown, Parquet statistics can usually resolve this filter without reading any rows.
    null_rows_df = df.filter(
        " OR ".join(f"{quoted(name)} IS NULL" for name in df.columns)
    )
    if not null_rows_df.isEmpty():
        null_cols = [
            row.column_name
            for row in count_nulls(null_rows_df).filter("n_nulls > 0").collect()
        ]
        raise ValueError(f"these study columns have nulls: {', '.join(null_cols)}")

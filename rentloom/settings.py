"""Column names and experiment settings shared across jobs."""

from dataclasses import dataclass

RENT = "money_room"
LABEL = "money_per_1m2"
# The columns that a model can be trained to predict.
TARGETS = (LABEL, RENT)


@dataclass(frozen=True)
class Experiment:
    """Rent model experiment settings. The seed determines fold assignment; seed and version determine file names."""

    seed: int = 435
    version: int = 56
    n_folds: int = 5

    def __post_init__(self) -> None:
        if self.n_folds < 2:
            raise ValueError("cross-validation needs at least two folds")

    @property
    def name(self) -> str:
        return f"seed{self.seed}_ver{self.version}"

    @property
    def folds(self) -> range:
        return range(self.n_folds)


EXPERIMENT = Experiment()

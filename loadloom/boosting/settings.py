"""Hyperparameters of a boosted model."""

from dataclasses import dataclass

# Initial prediction of every model, before any trees are added.
BASE_SCORE = 0.5


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters.

    Attributes:
        max_trees: Maximum number of boosting rounds; each adds one tree.
        max_depth: Maximum number of splits between the root and a leaf.
        learning_rate: Shrinkage factor: the fraction of each leaf's residual that a tree corrects.
        patience: Stop early after this many rounds without a lower test error, and keep the trees up to the best
            round. If ``None``, test rows are used only for reporting and cannot affect the model.
        l2: L2 regularization on leaf values, equivalent to adding this many zero-residual rows to each leaf.
        start_at_mean: Whether the first tree also shifts all predictions to the training mean, so that
            short runs with a low learning rate do not spend their rounds fitting the intercept.
    """

    max_trees: int
    max_depth: int
    learning_rate: float
    patience: int | None = None
    l2: float = 1.0
    start_at_mean: bool = False

    def __post_init__(self) -> None:
        counts = (
            self.max_trees,
            self.max_depth,
            1 if self.patience is None else self.patience,
        )
        if min(counts) < 1 or not 0 < self.learning_rate <= 1 or self.l2 <= 0:
            raise ValueError(
                f"all settings must be positive, and the learning rate at most 1: {self}"
            )


# Many shallow trees with a low learning rate, for calendar and yearly-lag features.
SEASONAL_SETTINGS = Settings(
    max_trees=1000, max_depth=3, learning_rate=0.01, patience=50
)
# The seasonal model fit on the full history, which leaves no holdout rows for early stopping.
FINAL_SETTINGS = Settings(max_trees=500, max_depth=3, learning_rate=0.01)
# Deep trees with a high learning rate, for the many interacting rolling features.
ROLLING_SETTINGS = Settings(max_trees=1000, max_depth=6, learning_rate=0.3, patience=50)

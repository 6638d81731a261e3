"""Linear models fitted by Spark ML and applied as plain column expressions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lead, lit, row_number

from barwright.conventions import AVERAGE_SPAN
from barwright.operators.bars import ticker_date_window
from barwright.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def score(self) -> Column:
        """Return the weighted sum of the feature columns plus the intercept."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class Backtest:
    """A fitted model with its holdout predictions (``scores``) and evaluation metrics (``quality``)."""

    model: LinearModel
    scores: DataFrame
    quality: Mapping[str, float | None]


def split_examples(
    bars: DataFrame, columns: Mapping[str, Column], holdout_from: date
) -> tuple[DataFrame, DataFrame]:
    """Compute ``columns`` and split bars with a full lookback window and a next bar into training and holdout sets.

    To prevent leakage, an example is used for training only if its next bar, which provides the label,
    also precedes the holdout period.
    """
    window_cols = {
        "position": row_number().over(ticker_date_window()),
        "next_date": lead("date").over(ticker_date_window()),
    }
    examples = checkpoint(
        bars.withColumns({**window_cols, **columns})
        .where((col("position") > AVERAGE_SPAN) & col("next_date").isNotNull())
        .select("ticker", "date", "next_date", *columns)
    )
    return examples.where(col("next_date") < holdout_from), examples.where(
        col("date") >= holdout_from
    )


def fit_linear(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    fallback: LinearModel,
) -> LinearModel:
    """Fit a Spark ML linear estimator, or return ``fallback`` if there are fewer than two distinct labels."""
    label = col(label_col).cast("double")
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        log.warning("Too little history to learn %s; using the naive model", label_col)
        return fallback
    feature_vector = array_to_vector(array(*feature_cols))
    model = estimator.fit(
        train_df.select(label.alias("label"), feature_vector.alias("features"))
    )
    return LinearModel(
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
        model.intercept,
    )

"""Direction and volatility regressions in Spark ML, using a time-based train/test split.

An example is used for training only if its entire outcome window precedes the split date, which
prevents data leakage from the scoring period.
"""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    lead,
    least,
    lit,
    row_number,
    stddev_samp,
    when,
)

from barmill.functions.frames import window_by_date, trailing_window
from barmill.indicators.metrics import with_metrics
from barmill.indicators.series import (
    MAX_PLAUSIBLE_RETURN,
    filter_bars_with_close,
    daily_returns,
    relative_change,
)
from barmill.schemas import KEY, METRICS
from barmill.session import checkpoint

# Clip features so that bad prints do not dominate the direction model's weights.
_FEATURE_LIMIT = 0.2

_SHORT_ROWS, _LONG_ROWS = 7, 30


def _clip(value: Column, limit: float) -> Column:
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _fit_linear_score(
    estimator: Estimator, examples: DataFrame, split_date: date
) -> Column:
    """Fit ``label`` on ``features`` and return the model's linear score as a column expression.

    The score is 0 if the training set is empty.
    """
    training = examples.filter(col("outcome_date") < split_date).select(
        array_to_vector(col("features")).alias("features"), col("label").cast("double")
    )
    if training.isEmpty():
        return lit(0.0)
    model = estimator.fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[index] * weight for index, weight in enumerate(weights))
    return sum(terms, lit(model.intercept))


def predict_up_probabilities(prices: DataFrame, split_date: date) -> DataFrame:
    """Return the probability of a higher next close and the actual outcome from ``split_date`` on.

    Uses logistic regression on RSI, daily return, volatility and the close relative to both moving
    averages.
    """
    window = window_by_date("ticker")
    close = col("close")
    return_features = [
        col("daily_return"),
        col("volatility"),
        *(relative_change(close, col(ma_col)) for ma_col in ("ma7", "ma30")),
    ]
    features = array(
        col("rsi14") / 100,
        *(_clip(feature, _FEATURE_LIMIT) for feature in return_features),
    )
    examples = checkpoint(
        filter_bars_with_close(prices)
        .select(
            *KEY,
            close,
            row_number().over(window).alias("bar_no"),
            lead("date").over(window).alias("outcome_date"),
            (lead(close).over(window) > close).alias("label"),
        )
        .transform(with_metrics)
        .dropna(subset=["label", *METRICS])
        .filter((col("bar_no") >= _LONG_ROWS) & (least("close", "ma7", "ma30") > 0))
        .select(*KEY, "outcome_date", "label", features.alias("features"))
    )
    logit = _fit_linear_score(
        LogisticRegression(regParam=0.0, tol=1e-7, maxIter=200), examples, split_date
    )
    return examples.filter(col("date") >= split_date).select(
        *KEY,
        col("label").alias("went_up"),
        (1 / (1 + exp(-logit))).alias("up_probability"),
    )


def predict_volatility(
    prices: DataFrame, split_date: date, horizon: int = 10
) -> DataFrame:
    """Return forecast and realised volatility of the next ``horizon`` returns from ``split_date`` on.

    Uses linear regression on the latest absolute return and short- and long-window volatility,
    following Corsi, *A Simple Approximate Long-Memory Model of Realized Volatility*, 2009.
    """
    window = window_by_date("ticker")
    stddev = stddev_samp("move")
    features = array(
        F.abs("move"),
        *(stddev.over(trailing_window(window, n)) for n in (_SHORT_ROWS, _LONG_ROWS)),
    )
    examples = checkpoint(
        daily_returns(prices)
        .withColumn("move", _clip(col("daily_return"), MAX_PLAUSIBLE_RETURN))
        .select(
            *KEY,
            "bar_no",
            lead("date", horizon).over(window).alias("outcome_date"),
            stddev.over(window.rowsBetween(1, horizon)).alias("label"),
            features.alias("features"),
        )
        .filter((col("bar_no") > _LONG_ROWS) & col("outcome_date").isNotNull())
    )
    forecast = _fit_linear_score(
        LinearRegression(regParam=0.0, solver="normal"), examples, split_date
    )
    return examples.filter(col("date") >= split_date).select(
        *KEY, col("label").alias("realised"), forecast.alias("forecast")
    )

"""Linear models with SQL expressions as features, so scoring stays in whole-stage codegen."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, exp, explode, expr, lit

from linepulse.storage import materialize

# Spline knots: oil temperature in degrees Celsius, humidity in percent.
OIL_KNOTS = range(120, 210, 10)
HUMIDITY_KNOTS = range(0, 125, 25)

_PRIOR_WEIGHT = 0.5


def linear_spline_basis(column: str, knots: range) -> list[str]:
    """Return SQL expressions for a piecewise linear spline basis over ``knots``.

    Out-of-range values, e.g. from a faulty sensor, are clamped. Null sets all features to zero.
    """
    clamped = f"least(greatest({column}, {knots[0]}), {knots[-1]})"
    return [
        f"nvl2({column}, greatest(1 - abs({clamped} - {knot}) / {knots.step}, 0), 0)"
        for knot in knots
    ]


def fit_linear(
    examples: DataFrame, label_col: str, features: Sequence[str]
) -> LinearRegressionModel:
    """Fit lightly regularized least squares in one pass. Labels should be roughly unit scale."""
    training_data = _build_training_data(
        examples.withColumn("count", lit(1)), label_col, features, prior=(-1, 1)
    )
    return LinearRegression(weightCol="weight", solver="normal", regParam=1e-3).fit(
        training_data
    )


def fit_logistic(
    examples: DataFrame, label_col: str, features: Sequence[str], shrinkage: float
) -> LogisticRegressionModel:
    """Fit a logistic model of a boolean label; ``shrinkage`` is the L2 penalty in example units.

    Identical examples are first aggregated into weighted rows. With low-cardinality inputs, the
    solver then iterates over a small table regardless of the archive size.
    """
    example_counts = materialize(examples.groupBy(*examples.columns).count(), "cells")
    training_data = _build_training_data(
        example_counts, label_col, features, prior=(0, 1)
    )
    reg_param = shrinkage / training_data.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(weightCol="weight", standardization=False, tol=1e-5)
    return estimator.setRegParam(reg_param).fit(training_data)


def _build_training_data(
    example_counts: DataFrame,
    label_col: str,
    features: Sequence[str],
    prior: Sequence[int],
) -> DataFrame:
    """Build weighted rows; a weak ``prior`` keeps the fit finite on single-class or empty data."""
    vector = expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    observed = example_counts.select(
        col(label_col).cast("double"), vector, col("count").cast("double")
    )
    pseudo_observations = example_counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(map(float, prior)))),
        array_repeat(lit(0.0), len(features)),
        lit(_PRIOR_WEIGHT),
    )
    training_data = observed.union(pseudo_observations).toDF(
        "label", "features", "weight"
    )
    return training_data.withColumn("features", array_to_vector("features"))


def linear_score(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[str]
) -> Column:
    """Return the linear predictor: the weighted sum of the features plus the intercept."""
    weighted_features = zip(
        model.coefficients.toArray().tolist(), features, strict=True
    )
    terms = [
        f"{weight!r}D * double({feature})" for weight, feature in weighted_features
    ]
    return expr(" + ".join(terms)) + model.intercept


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return the predicted probability of the positive class."""
    return 1 / (1 + exp(-linear_score(model, features)))

"""Apply a fitted linear model as a native column expression."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(model: LogisticRegressionModel, features: Column) -> Column:
    """Return the model's intercept plus the dot product of its weights and the `features` array.

    The intercept and weights are rounded to keep scores reproducible, since their last digits
    depend on floating-point summation order.
    """
    intercept, *weights = (
        round(float(w), 6) for w in [model.intercept, *model.coefficients]
    )
    return sum(
        (features[i] * weight for i, weight in enumerate(weights)), F.lit(intercept)
    )

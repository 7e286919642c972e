"""Small linear models. Each fit returns its prediction as a column expression, so scoring needs no model object."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit

_RIDGE_PENALTY = 1e-3
_IRLS_ITERATIONS = 3


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
    fallback: Column | None = None,
) -> Column:
    """Fit a logistic regression and return the predicted probability that `label` is true.

    Training requires examples of both classes. If either is missing, warn and return `fallback`, or the
    smoothed base rate if no fallback is given.
    """
    num_examples, num_positives = df.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_examples):
        fallback_name = "the base rate" if fallback is None else "a fixed rule"
        warnings.warn(
            f"{num_positives} of {num_examples} examples are positive; {fallback_name} replaces the model",
            stacklevel=2,
        )
        return (
            lit((num_positives + 1) / (num_examples + 2))
            if fallback is None
            else fallback
        )
    training = df.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
        lit(weight).alias("weight"),
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, weightCol="weight").fit(
        training
    )
    return 1 / (
        1 + exp(-(_linear_combination(features, model.coefficients) + model.intercept))
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column, weight: Column
) -> Column:
    """Fit a weighted least-squares regression in a single aggregation. The prediction is zero if `df` is empty."""
    terms = [col(f"term_{index}") for index in range(len(features) + 1)]
    examples = df.select(
        *(
            term.alias(f"term_{index}")
            for index, term in enumerate([*features, target])
        ),
        weight.alias("weight"),
    )
    cross_products = [
        array(*(F.sum(col("weight") * left * right) for right in terms))
        for left in terms[:-1]
    ]
    moments = np.nan_to_num(
        np.array(examples.agg(*cross_products).first(), dtype=float)
    )
    gram = moments[:, :-1] + _RIDGE_PENALTY * np.diag(np.diag(moments))
    return _linear_combination(features, np.linalg.lstsq(gram, moments[:, -1])[0])


def fit_least_absolute(
    df: DataFrame, features: Sequence[Column], target: Column, scale: Column
) -> Column:
    """Minimise absolute error using iteratively reweighted least squares. `scale` is each row's expected error."""
    prediction = fit_least_squares(df, features, target, 1 / scale)
    for _ in range(_IRLS_ITERATIONS):
        prediction = fit_least_squares(
            df, features, target, 1 / greatest(F.abs(target - prediction), scale / 100)
        )
    return prediction


def _linear_combination(
    features: Sequence[Column], coefficients: Sequence[float]
) -> Column:
    return sum(
        feature * float(coefficient)
        for feature, coefficient in zip(features, coefficients, strict=True)
    )

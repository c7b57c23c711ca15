"""Linear models stored as named coefficients, serialisable to readable JSON and scored as a column expression."""

from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop, lit

Coefficients = dict[str, float]

# Predictors are treated as collinear if the others leave less than this fraction of one's variance unexplained.
_RANK_TOLERANCE = 1e-12


def named_coefficients(
    names: Iterable[str], intercept: float, slopes: Iterable[float]
) -> Coefficients:
    """Return a dict of the intercept and the slopes, keyed by predictor name."""
    return {
        "intercept": float(intercept),
        **{name: float(slope) for name, slope in zip(names, slopes, strict=True)},
    }


def linear_score(
    predictors: Mapping[str, Column], coefficients: Coefficients | None
) -> Column:
    """Return the model's prediction as a column expression, or null if no model could be fitted."""
    if coefficients is None:
        return lit(None).cast("double")
    terms = (coefficients[name] * predictor for name, predictor in predictors.items())
    return sum(terms, lit(coefficients["intercept"]))


def fit_least_squares(
    df: DataFrame, predictors: Mapping[str, Column], target: Column
) -> Coefficients | None:
    """Fit ordinary least squares from means and covariances in one pass. Return None if the solution is not unique.

    Given collinear predictors, MLlib would silently return one of the many solutions.
    """
    variables = [*predictors.values(), target]
    row_count, means, covariance = df.agg(
        count("*"),
        array(*map(avg, variables)),
        array(
            *(array(*(covar_pop(x, y) for y in variables)) for x in predictors.values())
        ),
    ).first()
    if row_count < len(variables):
        return None
    covariance = np.array(covariance)
    cov_xx = covariance[:, :-1]
    cov_xy = covariance[:, -1]
    stddev = np.sqrt(np.diag(cov_xx))
    if np.any(stddev <= _RANK_TOLERANCE * np.abs(means[:-1])):
        return None
    correlation = cov_xx / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, cov_xy / stddev) / stddev
    return named_coefficients(predictors, means[-1] - slopes @ means[:-1], slopes)

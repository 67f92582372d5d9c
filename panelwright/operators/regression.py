"""Unpenalised logistic regression that detects when no finite fit exists.

The fitted probabilities are used for inverse probability weighting, so a fit that hits the iteration limit on separable
data must not be treated as converged. Each Newton step is one aggregation; only a few sums are collected to the driver.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column

MAX_ITERATIONS = 60

# The fit has converged when a step changes the log-odds by less than this on average.
_CONVERGENCE_TOLERANCE = 1e-7
# Relative eigenvalues of the information matrix below this threshold are treated as zero.
_SINGULARITY_TOLERANCE = 1e-11


def fit_logistic(
    df: DataFrame, features: Sequence[str], *, trials: str, successes: str
) -> list[float] | None:
    """Return the maximum-likelihood intercept and coefficients, or None if no finite fit exists.

    Constant and collinear features are supported. Rows are pre-aggregated by feature values, so each iteration scans
    one row per combination.
    """
    grouped_df = (
        df.groupBy(*features)
        .agg(F.sum(trials).alias("_trials"), F.sum(successes).alias("_successes"))
        .persist()
    )
    try:
        return _fit_newton_raphson(grouped_df, features)
    finally:
        grouped_df.unpersist()


def predict_probability(
    features: Sequence[str], coefficients: Sequence[float] | None
) -> Column:
    """Return the predicted probability of success, or null if ``coefficients`` is None."""
    if coefficients is None:
        return F.lit(None).cast("double")
    log_odds = reduce(
        add,
        (
            term * float(coef)
            for term, coef in zip(_design_columns(features), coefficients, strict=True)
        ),
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_newton_raphson(
    grouped_df: DataFrame, features: Sequence[str]
) -> list[float] | None:
    coefficients = np.zeros(len(features) + 1)
    basis = None
    for _ in range(MAX_ITERATIONS):
        gradient, information = _gradient_and_information(
            grouped_df, features, coefficients
        )
        if basis is None:
            if not information[0, 0] > 0:
                return None
            basis = _whitening_basis(information)
            tolerance_scale = np.sqrt(information[0, 0])
        whitened_information = basis.T @ information @ basis
        if np.linalg.eigvalsh(whitened_information).min() < _SINGULARITY_TOLERANCE:
            return None
        step = np.linalg.solve(whitened_information, basis.T @ gradient)
        coefficients += basis @ step
        if np.linalg.norm(step) < _CONVERGENCE_TOLERANCE * tolerance_scale:
            return coefficients.tolist()
    return None


def _design_columns(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0), *(as_column(name).cast("double") for name in features)]


def _gradient_and_information(
    grouped_df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradient and the Fisher information matrix."""
    terms = _design_columns(features)
    prob = predict_probability(features, coefficients)
    trials = F.col("_trials")
    successes = F.col("_successes")
    upper_indices = np.triu_indices(len(terms))
    scored_df = grouped_df.withColumns(
        {
            "_residual": successes - trials * prob,
            "_variance": trials * prob * (1 - prob),
        }
    )
    sums = scored_df.agg(
        *(F.sum(F.col("_residual") * term) for term in terms),
        *(
            F.sum(F.col("_variance") * terms[i] * terms[j])
            for i, j in zip(*upper_indices, strict=True)
        ),
    ).first()
    values = np.array([value or 0.0 for value in sums])
    information = np.zeros((len(terms), len(terms)))
    information[upper_indices] = values[len(terms) :]
    return values[: len(terms)], information + np.triu(information, 1).T


def _whitening_basis(information: np.ndarray) -> np.ndarray:
    """Return a basis for the non-degenerate feature subspace, scaled so the initial information is the identity."""
    scale = np.sqrt(np.diag(information))
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(information / np.outer(scale, scale))
    is_nonzero = eigenvalues > _SINGULARITY_TOLERANCE * eigenvalues.max()
    return (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]) / scale[:, None]
    )

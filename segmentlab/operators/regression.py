"""Least squares, polynomial and lasso regression from one scan of the data.

``condensing`` reduces a dataset to the triangular factor R of the QR decomposition of its terms and
target. R has one row per term regardless of the dataset size, yet gives every linear model the same
squared error as the original rows, so all degrees and penalties are fitted and evaluated on it.
Unlike the normal equations, it is numerically stable for nearly or perfectly collinear terms.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, array, number, quoted
from segmentlab.operators.columns import as_number
from segmentlab.operators.encoding import Term, term_expression
from segmentlab.operators.lasso import RANK_TOLERANCE, lasso_weights

MAX_TABULATED_INPUTS = 12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per term. The first (empty) term is the intercept.

    A model fitted on an empty dataset has null weights and predicts null.
    """

    terms: Sequence[Term]
    weights: Sequence[float | None]

    def named_weights(self) -> list[tuple[str, float | None]]:
        """Return (term name, weight) pairs, with names such as 'intercept', 'a' or 'a*b'."""
        names = ("*".join(term) or "intercept" for term in self.terms)
        return list(zip(names, self.weights))

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        weighted_terms = [
            f"{number(weight)} * {term_expression(term)}"
            for term, weight in zip(self.terms, self.weights)
            if weight != 0 or not term
        ]
        return F.expr(" + ".join(weighted_terms))

    def indicator_prediction(self) -> Column:
        """Return ``prediction`` for binary features, using a lookup table of all combinations.

        The cost per row scales with the number of features rather than the number of terms.
        """
        features = [term[0] for term in self.terms if len(term) == 1]
        if None in self.weights or not 0 < len(features) <= MAX_TABULATED_INPUTS:
            return self.prediction()
        bits = {name: 1 << i for i, name in enumerate(features)}
        indices = np.arange(1 << len(features))
        masks = (sum(bits[name] for name in set(term)) for term in self.terms)
        lookup = sum(
            weight * (indices & mask == mask)
            for mask, weight in zip(masks, self.weights)
        )
        index_sql = " + ".join(
            f"int({quoted(name)}) * {bit}" for name, bit in bits.items()
        )
        return F.expr(f"{array(map(number, lookup))}[{index_sql}]")


@dataclass(frozen=True)
class Design:
    """The QR factor R of an ``n``-row design matrix, with the target as the last column."""

    terms: Sequence[Term]
    n: int
    factor: np.ndarray

    def __add__(self, other: "Design") -> "Design":
        """Merge two designs into one that represents the rows of both."""
        factor = np.linalg.qr(np.vstack([self.factor, other.factor]), "r")
        return Design(self.terms, self.n + other.n, factor)

    def least_squares(self, degree: int | None = None) -> LinearModel:
        """Fit least squares on the terms up to ``degree`` (default: all). Degree 0 fits the mean.

        For a singular design, the minimum-norm solution is used.
        """
        terms = self._terms_up_to(degree)
        features, target, norms = self._centred(len(terms))
        coefs = np.zeros(len(norms))
        nonconstant = features.any(axis=0)
        if nonconstant.any():
            scaled = features[:, nonconstant] / norms[nonconstant]
            rcond = RANK_TOLERANCE / np.linalg.norm(scaled, 2)
            coefs[nonconstant] = (
                np.linalg.lstsq(scaled, target, rcond)[0] / norms[nonconstant]
            )
        return self._with_intercept(terms, coefs)

    def lasso(
        self, alpha: float, degree: int | None = None, normalize: bool = False
    ) -> LinearModel:
        """Fit a lasso model, minimising MSE / 2 plus alpha times the L1 norm of the weights.

        The intercept is not penalised, and unused terms get a weight of exactly 0. With
        ``normalize``, the penalty applies as if each term had been scaled to unit variance.
        """
        terms = self._terms_up_to(degree)
        features, target, _ = self._centred(len(terms))
        nonconstant = features.any(axis=0)
        coefs = np.zeros(len(terms) - 1)
        norms = np.linalg.norm(features[:, nonconstant], axis=0)
        scales = norms / math.sqrt(self.n) if normalize else 1
        penalties = self.n * alpha * scales / norms
        coefs[nonconstant] = (
            lasso_weights(features[:, nonconstant] / norms, target, penalties) / norms
        )
        return self._with_intercept(terms, coefs)

    def lasso_objective(self, model: LinearModel, alpha: float) -> float | None:
        """Evaluate the ``lasso`` objective without normalisation."""
        rmse = self.rmse(model)
        return (
            None
            if rmse is None
            else rmse**2 / 2 + alpha * sum(map(abs, model.weights[1:]))
        )

    def rmse(self, model: LinearModel) -> float | None:
        """Return a model's RMSE on this design. It must use these terms or a prefix of them."""
        if not self.n or None in model.weights:
            return None
        weights = np.zeros(len(self.terms))
        weights[: len(model.weights)] = model.weights
        residuals = self.factor[:, -1] - self.factor[:, :-1] @ weights
        return float(np.linalg.norm(residuals)) / math.sqrt(self.n)

    def totals(self) -> list[float]:
        """Return the sum of each term over all rows, which for an indicator is its count."""
        return (self.factor[0, 0] * self.factor[0, :-1]).tolist()

    def _terms_up_to(self, degree: int | None) -> list[Term]:
        return [term for term in self.terms if degree is None or len(term) <= degree]

    def _centred(self, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the blocks of R for the centred terms and target, and the uncentred term norms.

        The intercept is the first term, so dropping the first row and column centres the others.
        Centring a constant term leaves only rounding error, which is set to zero.
        """
        features = self.factor[1:, 1:n_terms]
        norms = np.linalg.norm(self.factor[:, 1:n_terms], axis=0)
        nonconstant = np.linalg.norm(features, axis=0) > RANK_TOLERANCE * norms
        return features * nonconstant, self.factor[1:, -1], norms

    def _with_intercept(self, terms: Sequence[Term], coefs: np.ndarray) -> LinearModel:
        if not self.n:
            return LinearModel(terms, [None] * len(terms))
        means = self.factor[0] / self.factor[0, 0]
        intercept = means[-1] - means[1 : len(terms)] @ coefs
        return LinearModel(terms, [float(intercept), *coefs.tolist()])


def rmse_by_group(
    df: DataFrame, target: str, prediction_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null target count ``n`` and each prediction column's RMSE per group."""
    rmse_exprs = {
        name: f"sqrt(avg(pow({as_number(target)} - {quoted(name)}, 2)))"
        for name in prediction_cols
    }
    return aggregate(df, by, n=f"count({as_number(target)})", **rmse_exprs)


def error_reduction_percent(
    baseline_error: float | None, model_error: float | None
) -> float | None:
    """Return the percentage reduction in error relative to the baseline, to two decimals."""
    if not baseline_error or model_error is None:
        return None
    return round(100 * (baseline_error - model_error) / baseline_error, 2)

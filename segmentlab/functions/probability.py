"""Tail probabilities of test statistics, as column expressions.

Both p-values are computed with the regularised incomplete beta function from the Commons Math
library bundled with Spark, so any number of tests can be evaluated without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"


def regularised_beta(x: Column, a: Column, b: Column) -> Column:
    """Return I(x; a, b) if x is non-null and both shape parameters are positive, otherwise null."""
    value = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(x.isNotNull() & (a > 0) & (b > 0), value)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of Pearson's r over n pairs, using Student's t distribution."""
    return regularised_beta(1 - r * r, (n - 2) / 2, F.lit(0.5))


def f_p_value(f: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail probability of the F distribution with the given degrees of freedom."""
    return regularised_beta(
        F.try_divide(dof_within, dof_within + dof_between * f),
        dof_within / 2,
        dof_between / 2,
    )

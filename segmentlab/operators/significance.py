"""Pearson and one-way ANOVA tests. Undefined tests return nulls instead of raising."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.probability import correlation_p_value, f_p_value
from segmentlab.functions.sql import aggregate, number, quoted
from segmentlab.operators.columns import select_group_values
from segmentlab.operators.correlation import PEARSON_R_SQL, pair_moments
from segmentlab.operators.groups import GroupStats

ALPHA = 0.05


def pearson_test(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each pair (``x``, ``y``) of columns for correlation, within each ``by`` group.

    Returns ``n``, ``r``, the ``slope`` and ``intercept`` of the regression of y on x, the two-sided
    ``p_value`` and ``reject``. A test requires at least three rows and two non-constant columns.
    """
    corr_df = pair_moments(df, pairs, by).withColumn(
        "r", F.expr(f"if(n > 2, {PEARSON_R_SQL}, NULL)")
    )
    slope_sql = "if(r IS NULL, NULL, sxy / sxx)"
    return corr_df.withColumn(
        "p_value", correlation_p_value(F.col("r"), F.col("n"))
    ).selectExpr(
        *map(quoted, by),
        "x",
        "y",
        "n",
        "r",
        f"{slope_sql} AS slope",
        f"mean_y - {slope_sql} * mean_x AS intercept",
        "p_value",
        f"p_value < {number(alpha)} AS reject",
    )


def group_moments(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return ``n``, ``mean`` and population ``variance`` per group; exact for constant groups."""
    return aggregate(
        select_group_values(df, column, by),
        by,
        n="count(*)",
        mean="if(min(value) = max(value), min(value), avg(value))",
        variance="if(min(value) = max(value), 0, var_pop(value))",
    )


def one_way_anova(
    df: DataFrame,
    column: str,
    group_col: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether the mean of ``column`` differs between the levels of ``group_col``.

    Runs one test per ``by`` group, returning the row count ``n``, level count ``k``, ``f_stat``,
    ``p_value`` and ``reject``. Requires at least two levels and non-zero within-group variance.
    """
    keys = [*by, group_col]
    return anova_of_moments(
        GroupStats(group_moments(df, column, keys), keys).table, by, alpha
    )


def anova_of_moments(
    moments: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Compute ``one_way_anova`` from materialised ``group_moments``, which are read twice."""
    grand_mean_df = aggregate(moments, by, grand_mean="sum(n * mean) / sum(n)")
    sums_df = aggregate(
        GroupStats(grand_mean_df, by).attach(moments),
        by,
        n="coalesce(sum(n), 0)",
        k="count(*)",
        explained="sum(n * (mean - grand_mean) * (mean - grand_mean))",
        residual="sum(n * variance)",
    )
    f_stat = F.expr(
        "if(k > 1 AND residual > 0, explained / (k - 1) / (residual / (n - k)), NULL)"
    )
    p_value = f_p_value(f_stat, F.expr("k - 1"), F.expr("n - k"))
    anova_df = sums_df.select(
        *by, "n", "k", f_stat.alias("f_stat"), p_value.alias("p_value")
    )
    return anova_df.withColumn("reject", F.col("p_value") < alpha)

"""Means, standard deviations and z-scores over long trailing windows.

Spark re-aggregates a sliding frame for every row. This module computes a frame's sum as the
difference of two running totals, so the cost is independent of frame length. The totals are
integers, so the difference is exact and a constant series has a standard deviation of exactly zero.

An extreme outlier, such as an error code, would overflow the totals or permanently degrade their
precision. Outliers are therefore aggregated separately, in double precision, while in the frame.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, exact

_OUTLIER_THRESHOLD_UNITS = "1e9"


@dataclass(frozen=True)
class Moments:
    """SQL expressions for one measure's statistics, valid after ``with_trailing_moments``.

    Each statistic is null if the frame contains fewer than ``min_values`` non-null values.
    """

    measure: str
    min_values: int

    @property
    def count(self) -> str:
        """The number of non-null values."""
        return f"_{self.measure}_count"

    @property
    def terms(self) -> dict[str, str]:
        """The expressions to sum, keyed by output column name."""
        units = exact.units(self.measure)
        inlier = (
            f"CAST(IF(abs({units}) < {_OUTLIER_THRESHOLD_UNITS}, {units}, 0) AS BIGINT)"
        )
        return {
            self.count: f"CAST({self.measure} IS NOT NULL AS INT)",
            self.huge_count: f"CAST({self.huge_value} IS NOT NULL AS INT)",
            self._total: inlier,
            self._squares: f"CAST({inlier} * {inlier} AS DECIMAL(18, 0))",
        }

    @property
    def huge_value(self) -> str:
        """The row's value in fixed-point units if it is an outlier, otherwise null."""
        units = exact.units(self.measure)
        return f"IF(abs({units}) < {_OUTLIER_THRESHOLD_UNITS}, NULL, {units})"

    @property
    def huge_count(self) -> str:
        """The number of outliers."""
        return f"_{self.measure}_huge_count"

    @property
    def huge(self) -> str:
        """A struct with the outliers' ``mean`` and ``variance``, both null if there are none."""
        return f"_{self.measure}_huge"

    @property
    def mean(self) -> str:
        """The mean."""
        return self._if_enough(
            f"{self._whole} / ({self.count} * 1e{exact.MEASURE_PLACES})"
        )

    @property
    def deviation(self) -> str:
        """The sample standard deviation."""
        variance = f"try_divide({self._spread}, {self.count} * ({self.count} - 1D))"
        return self._if_enough(f"sqrt({variance}) / 1e{exact.MEASURE_PLACES}")

    @property
    def z_score(self) -> str:
        """The row's z-score, rounded to 2 decimal places, or null if all values are equal.

        Dividing before taking a single square root keeps floating-point error from shifting a
        score that falls exactly on a rounding tie.
        """
        offset = f"({exact.units(self.measure)} * {self.count} - {self._whole})"
        squared_score = (
            f"try_divide(1e4 * {offset} * {offset} * ({self.count} - 1), "
            f"{self.count} * {self._spread})"
        )
        return self._if_enough(
            f"nanvl(rint(signum({offset}) * sqrt({squared_score})) + 0, NULL) / 100"
        )

    @property
    def _total(self) -> str:
        return f"_{self.measure}_total"

    @property
    def _whole(self) -> str:
        return f"({self._total} + coalesce({self.huge_count} * {self.huge}.mean, 0))"

    @property
    def _squares(self) -> str:
        return f"_{self.measure}_squares"

    @property
    def _spread(self) -> str:
        """Count times the sum of squared deviations, within and between inliers and outliers."""
        inlier_count = f"({self.count} - {self.huge_count})"
        inlier_sum = f"CAST({self._total} AS DECIMAL(19, 0))"
        inlier_term = f"CAST({inlier_count} * {self._squares} - {inlier_sum} * {inlier_sum} AS DOUBLE)"
        divisor = f"greatest({inlier_count}, 1)"
        mean_diff = f"({self.huge}.mean - {self._total} / {divisor})"
        per_outlier = f"{self.count} * {self.huge}.variance + {inlier_count} * {mean_diff} * {mean_diff}"
        outlier_term = f"coalesce({self.huge_count} * ({per_outlier}), 0)"
        return f"({inlier_term} * ({self.count} / {divisor}) + {outlier_term})"

    def _if_enough(self, statistic: str) -> str:
        return f"IF({self.count} >= {self.min_values}, {statistic}, NULL)"


def with_trailing_moments(
    df: DataFrame,
    key: str,
    order: str,
    window_size: int,
    *moments: Moments,
    unit: str = "ROWS",
) -> DataFrame:
    """Add the aggregates that ``moments`` require, over a trailing window ending at each row.

    Rows are partitioned by ``key`` and sorted by ``order``. If ``unit`` is ``RANGE``, ``order``
    must be a single integer expression, and ``window_size`` is in its units instead of in rows.
    """
    window_spec = f"PARTITION BY {key} ORDER BY {order}"
    running_window = (
        f"OVER ({window_spec} {unit} BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    expired_window = f"OVER ({window_spec} {unit} BETWEEN UNBOUNDED PRECEDING AND {window_size} PRECEDING)"
    terms = {name: term for m in moments for name, term in m.terms.items()}
    totals = {
        name: f"sum({name}) {running_window} - coalesce(sum({name}) {expired_window}, 0)"
        for name in terms
    }
    position = f"row_number() OVER ({window_spec})" if unit == "ROWS" else order

    # Only rows with an outlier in their frame keep their position and incur the sliding window cost.
    # A key's other rows get a null position, making them peers whose frame Spark aggregates once.
    has_outlier = " OR ".join(f"{m.huge_count} > 0" for m in moments)
    sliding_window = (
        f"OVER (PARTITION BY {key} ORDER BY _place RANGE {window_size - 1} PRECEDING)"
    )
    return (
        df.withColumns(named_exprs(**terms))
        .withColumns(named_exprs(**totals, _place=position))
        .withColumns(named_exprs(_place=f"IF({has_outlier}, _place, NULL)"))
        .withColumns(named_exprs(**{m.huge: m.huge_value for m in moments}))
        .withColumns(
            named_exprs(
                **{
                    m.huge: _outlier_moments_expr(m.huge, sliding_window)
                    for m in moments
                }
            )
        )
    )


def with_overall_moments(
    df: DataFrame, population_df: DataFrame, moments: Moments
) -> DataFrame:
    """Add the aggregates that ``moments`` requires, computed over all of ``population_df``."""
    sums = ", ".join(f"sum({term}) AS {name}" for name, term in moments.terms.items())
    outlier_stats = _outlier_moments_expr(moments.huge_value)
    totals = population_df.selectExpr(
        f"struct({sums}, {outlier_stats} AS {moments.huge})"
    ).scalar()
    return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")


def _outlier_moments_expr(value_expr: str, over_clause: str = "") -> str:
    return f"struct(avg({value_expr}) {over_clause} AS mean, var_pop({value_expr}) {over_clause} AS variance)"

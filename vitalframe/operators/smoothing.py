"""Gap imputation with uncertainty estimates, using a Kalman smoother.

A series is modelled as its mean plus an AR(1) signal plus independent noise. The model is
time-reversible, so the same Kalman filter runs forward and backward, crossing each gap in a single
step and recording its state at the gap boundary. Each missing step is estimated by combining the
forward and backward forecasts (Fraser and Potter, 1969). This conditions exactly on all
observations, using only native Spark expressions and no matrix operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, named

# Gaps are exploded in chunks of this many steps to avoid building huge arrays for long gaps.
_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class SignalModel:
    """AR(1)-plus-noise model with lag-h autocorrelation ``signal_share * persistence ** h``."""

    signal_share: float = 0.8
    persistence: float = 0.8

    def __post_init__(self) -> None:
        if not (0 < self.signal_share <= 1 and 0 <= self.persistence < 1):
            raise ValueError(
                "signal_share must be in (0, 1], and persistence in [0, 1)"
            )

    def forecast(self, state: str, step: str) -> tuple[str, str]:
        """Return SQL for the signal's mean and variance at ``step``. The prior variance is 1."""
        decay_factor = f"pow({self.persistence}D, abs({step} - {state}.at))"
        return (
            f"({decay_factor} * {state}.mean)",
            f"(1 - pow({decay_factor}, 2) * (1 - {state}.variance))",
        )

    def edges(self, points: str) -> str:
        """Return SQL that runs the filter over ``points``, collecting its state before each gap."""
        mean, variance = self.forecast("state", "point.at")
        noise_variance = f"{(1 - self.signal_share) / self.signal_share}D"
        gain = f"({variance} / ({variance} + {noise_variance}))"
        updated_edges = (
            "array_append(state.edges, struct(state.at, state.mean, state.variance))"
        )
        return f"""aggregate(
            {points},
            struct({points}[0].at AS at, 0D AS mean, 1D AS variance,
                   array_repeat(struct(0L AS at, 0D AS mean, 0D AS variance), 0) AS edges),
            (state, point) -> struct(
                point.at AS at,
                {mean} + {gain} * (point.value - level - {mean}) AS mean,
                {gain} * {noise_variance} AS variance,
                IF(abs(point.at - state.at) > 1, {updated_edges}, state.edges) AS edges),
            state -> state.edges)"""


def estimate_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_col: str,
    model: SignalModel = SignalModel(),
    min_values: int = 2,
) -> DataFrame:
    """Return one row per missing step between a series' first and last value, for any gap length.

    ``estimate`` and ``std_error`` are the conditional mean and standard deviation of the missing
    value, using the series' own mean and sample variance. A constant series gives that constant
    with an error of exactly 0. ``gap_length`` is the number of steps in the row's gap. Series with
    fewer than ``min_values`` non-null values produce no rows.

    ``df`` must have one row per series and integer ``step_col``, such as an hour index, so that
    the time range bounds the memory a task needs for one series.
    """
    is_constant = f"min({value_col}) = max({value_col})"
    agg_cols = named(
        points=f"sort_array(collect_list(struct(bigint({step_col}) AS at, {value_col} AS value)))",
        level=f"IF({is_constant}, min({value_col}), avg({value_col}))",
        spread=f"IF({is_constant}, 0D, var_samp({value_col}))",
        n_values="count(1)",
    )
    boundary_states = f"arrays_zip({model.edges('points')}, reverse({model.edges('reverse(points)')}))"
    chunk_steps = f"sequence(_from, least(_from + {_CHUNK_SIZE}, closes.at) - 1)"
    (forward_mean, forward_var), (backward_mean, backward_var) = (
        model.forecast(state_col, step_col) for state_col in ("opens", "closes")
    )
    signal_share = f"{model.signal_share}D"
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys)
        .agg(*agg_cols)
        .filter(f"n_values >= {min_values}")
        .selectExpr(
            *keys, "level", "spread", f"inline({boundary_states}) AS (opens, closes)"
        )
        .withColumns(
            named_exprs(
                _from=f"explode(sequence(opens.at + 1, closes.at - 1, {_CHUNK_SIZE}L))"
            )
        )
        .withColumns(named_exprs(**{step_col: f"explode({chunk_steps})"}))
        .withColumns(
            named_exprs(_precision=f"1 / {forward_var} + 1 / {backward_var} - 1")
        )
        .select(
            *keys,
            step_col,
            *named(
                gap_length="closes.at - opens.at - 1",
                estimate=f"level + ({forward_mean} / {forward_var} + {backward_mean} / {backward_var})"
                " / _precision",
                std_error=f"sqrt(spread * ({signal_share} / _precision + 1 - {signal_share}))",
            ),
        )
    )

"""Periodicity detection for irregular samples, using the floating-mean Lomb-Scargle periodogram.

The least-squares fit of a constant plus a sinusoid needs only ten sums per period (Zechmeister and
Kürster, 2009). Partial sums merge across tasks, so a series is never sorted or moved to one task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, named
from vitalframe.operators.joins import salted_join
from vitalframe.schemas import DOUBLE, LONG, build_schema

# Explained variance ratios within this tolerance differ only by rounding error.
TIE_TOLERANCE = 1e-12

_MICROS_PER_HOUR = 3_600_000_000

# y is the centred value; c and s are the phase's cosine and sine. Only phase sums need a timestamp.
_VALUE_SUMS = ("y", "yy")
_PHASE_SUMS = ("c", "s", "cc", "cs", "ss", "yc", "ys")


def compute_origins(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return each key's start time (``origin``), mean (``centre``) and non-null ``count``."""
    agg_cols = named(
        origin=f"min({time_col})", centre=f"avg({value_col})", count="count(1)"
    )
    return df.filter(f"{value_col} IS NOT NULL").groupBy(key).agg(*agg_cols)


def periodogram(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    period_hours: Sequence[float],
    origins_df: DataFrame | None = None,
) -> DataFrame:
    """Fit ``mean_level + amplitude * cos(2 pi (t - peak) / P)`` for each key and period.

    ``peak_hour`` is measured from the midnight before the key's first value and is less than the
    period. ``samples`` counts the key's non-null values, and ``explained`` is the fraction of their
    variance explained by the fit. Constant series are omitted, as are periods for which the
    timestamps have fewer than three distinct phases.

    ``origins_df`` has the schema returned by ``compute_origins``. Only its keys are fitted.
    """
    origins_df = (
        compute_origins(df, key, time_col, value_col)
        if origins_df is None
        else origins_df
    )
    df = df.filter(f"{value_col} IS NOT NULL").select(key, time_col, value_col)
    joined_df = salted_join(
        df, origins_df.select(key, "origin", "centre"), [key], counts=origins_df
    )
    terms = named(
        elapsed=f"{clock.to_micros(time_col)} - {clock.to_micros('origin')}",
        y=f"{value_col} - centre",
    )
    periods_us = [round(hours * _MICROS_PER_HOUR) for hours in period_hours]
    sums_df = _partial_sums(
        joined_df.select(key, "origin", "centre", *terms), key, periods_us
    )

    means = {name: f"sum({name}) / sum(samples)" for name in _VALUE_SUMS}
    means |= {name: f"try_divide(sum({name}), sum(timed))" for name in _PHASE_SUMS}
    covariances = {
        a + b: f"{means[a + b]} - ({means[a]}) * ({means[b]})"
        for a, b in "cc cs ss yc ys yy".split()
    }
    moments_df = sums_df.groupBy(key, "period").agg(
        *named(
            samples="sum(samples)",
            origin="min(origin)",
            centre="min(centre)",
            **covariances,
        ),
        *named(c=means["c"], s=means["s"], y=means["y"]),
        # The first sample has phase 0, so two distinct positive phases imply three in total.
        *named(three_phases="min(low_phase) < max(high_phase)"),
    )
    determinant = "(cc * ss - cs * cs)"
    coefficients = named_exprs(
        a=f"try_divide(yc * ss - ys * cs, {determinant})",
        b=f"try_divide(ys * cc - yc * cs, {determinant})",
    )
    time_of_day_us = f"{clock.to_micros('origin')} % {24 * _MICROS_PER_HOUR}"
    peak_phase = f"pmod(atan2(b, a) / (2 * pi()) + {time_of_day_us} / period, 1)"
    return (
        moments_df.filter(f"three_phases AND {determinant} > 0 AND yy > 0")
        .withColumns(coefficients)
        .select(
            key,
            "samples",
            *named(
                period_hours=f"period / {_MICROS_PER_HOUR}",
                mean_level="centre + y - a * c - b * s",
                amplitude="hypot(a, b)",
                peak_hour=f"IF({peak_phase} < 1 - {TIE_TOLERANCE}, {peak_phase}, 0) * period / {_MICROS_PER_HOUR}",
                explained="least((a * yc + b * ys) / yy, 1)",
            ),
        )
    )


def select_dominant_periods(fits_df: DataFrame, key: str) -> DataFrame:
    """Return each key's fit with the highest explained variance; ties go to the shortest period."""
    max_explained = f"max(explained) OVER (PARTITION BY {key})"
    agg_exprs = {
        name: f"min_by({name}, period_hours)" for name in fits_df.columns if name != key
    }
    tied_df = fits_df.withColumns(named_exprs(_most=max_explained)).filter(
        f"explained >= _most - {TIE_TOLERANCE}"
    )
    return tied_df.groupBy(key).agg(*named(**agg_exprs))


def _partial_sums(df: DataFrame, key: str, periods_us: Sequence[int]) -> DataFrame:
    """Aggregate each Arrow batch by key and period, without exploding the samples by period.

    Elapsed times are split into whole hours and remainders. Sines and cosines are evaluated only
    for the distinct values of each, then combined by angle addition.
    """
    passthrough_cols = [key, "origin", "centre"]
    sum_cols = (*_VALUE_SUMS, *_PHASE_SUMS)
    integer_cols = ("period", "samples", "timed", "low_phase", "high_phase")
    schema = build_schema(
        df.select(*passthrough_cols).schema,
        **dict.fromkeys(integer_cols, LONG),
        **dict.fromkeys(sum_cols, DOUBLE),
    )

    def to_phasors(elapsed: np.ndarray, period: int) -> np.ndarray:
        return np.exp(np.fmod(elapsed, period) * (2j * np.pi / period))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_codes = batch[key].dictionary_encode().indices.to_numpy()
            batch = batch.take(np.argsort(key_codes, kind="stable"))
            sizes = np.bincount(key_codes)
            starts = np.cumsum(sizes) - sizes
            passthrough_arrays = batch.select(passthrough_cols).take(starts).columns
            has_time = batch["elapsed"].is_valid().cast(pa.int64()).to_numpy()
            elapsed = batch["elapsed"].fill_null(0).to_numpy()
            y = batch["y"].cast(pa.float64()).to_numpy()
            hours, hour_idx = np.unique(
                elapsed // _MICROS_PER_HOUR * _MICROS_PER_HOUR, return_inverse=True
            )
            remainders, remainder_idx = np.unique(
                elapsed % _MICROS_PER_HOUR, return_inverse=True
            )
            null_time_idx = np.flatnonzero(has_time == 0)
            timestamp_counts, *value_sums = (
                np.add.reduceat(term, starts) for term in (has_time, y, y * y)
            )
            for period in periods_us:
                phase = elapsed - elapsed // period * period
                phasors = (
                    to_phasors(hours, period)[hour_idx]
                    * to_phasors(remainders, period)[remainder_idx]
                )
                phasors[null_time_idx] = 0
                c, s = phasors.real.copy(), phasors.imag.copy()
                phase_terms = (c, s, c * c, c * s, s * s, y * c, y * s)
                aggregates = (
                    np.full(len(sizes), period),
                    sizes,
                    timestamp_counts,
                    np.minimum.reduceat(np.where(phase == 0, period, phase), starts),
                    np.maximum.reduceat(phase, starts),
                    *value_sums,
                    *(np.add.reduceat(term, starts) for term in phase_terms),
                )
                yield pa.record_batch(
                    [*passthrough_arrays, *aggregates], names=schema.names
                )

    return df.mapInArrow(aggregate_batches, schema)

"""Estimate whether a view was completed when its completion flag is missing or malformed.

Completion depends almost entirely on the fraction of the title watched, and the relationship is
nonlinear: it jumps near the end, and implausible watch times carry little signal. The model is
therefore a lookup table of completion rates over narrow bins of that fraction, fitted with a single
aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.constants import typed_literal
from showledger.operators.viewing import title_durations
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.skew import lookup_join

BINS_PER_DURATION = 40
# Weight of the prior, in views, when smoothing a bin's completion rate towards the overall rate.
PRIOR_VIEWS = 10

# The watched-fraction bins are followed by three special bins, then 63 for titles with no duration.
_OVERFLOW_BIN = 2 * BINS_PER_DURATION
_NO_MINUTES, _NEGATIVE_MINUTES, _NO_DURATION = range(
    _OVERFLOW_BIN + 1, _OVERFLOW_BIN + 4
)
_NUM_BINS = _NO_DURATION + 63


def predict_completion(
    viewing_logs: DataFrame, content: DataFrame, cutoff: date
) -> DataFrame:
    """Train on labeled views before ``cutoff`` and predict a ``probability`` for all others."""
    output_columns = ["log_id", "user_id", "content_id", "completed"]
    is_training = (F.col("date") < cutoff).eqNullSafe(True) & F.isnotnull("completed")
    durations = checkpointed(title_durations(content))

    # Aggregate the training data and count the views to score per title in a single pass.
    minutes = F.when(is_training, F.col("watch_time_m")).alias("watch_time_m")
    summary = checkpointed(
        viewing_logs.groupBy("content_id", is_training.alias("trains"), minutes).agg(
            F.count("*").alias("count"), F.count_if("completed").alias("finished")
        )
    )
    rates = _completion_rates(
        lookup_join(summary.filter("trains"), durations, "content_id", "left")
    )
    views_to_score = viewing_logs.filter(~is_training).select(
        *output_columns, "watch_time_m"
    )
    return lookup_join(
        views_to_score, durations, "content_id", "left", summary.filter("NOT trains")
    ).select(
        *output_columns,
        typed_literal(rates, "array<double>")[_watch_time_bin()].alias("probability"),
    )


def _watch_time_bin() -> Column:
    """Bin a view by fraction watched, or by minutes watched if the title has no duration."""
    minutes = F.col("watch_time_m").cast("double")
    duration = F.col("duration_min")
    return (
        F.when(minutes.isNull(), _NO_MINUTES)
        .when(minutes < 0, _NEGATIVE_MINUTES)
        .when(duration.isNull(), _NO_DURATION + 2 * F.log2(minutes + 1))
        .otherwise(
            F.least(minutes * BINS_PER_DURATION / duration, F.lit(_OVERFLOW_BIN))
        )
        .cast("int")
    )


def _completion_rates(training: DataFrame) -> list[float]:
    """Return a smoothed completion rate for every bin, including bins with no training views."""
    bin_counts = training.groupBy(_watch_time_bin()).agg(
        F.sum("count"), F.sum("finished")
    )
    views = [0] * _NUM_BINS
    completions = [0] * _NUM_BINS
    for bin_index, view_count, completion_count in bin_counts.collect():
        views[bin_index], completions[bin_index] = view_count, completion_count
    overall_rate = (sum(completions) + 1) / (sum(views) + 2)
    return [
        (c + PRIOR_VIEWS * overall_rate) / (v + PRIOR_VIEWS)
        for c, v in zip(completions, views)
    ]

"""Viewing activity reports built from silver tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.business import safe_divide, sum_or_zero
from showledger.functions.constants import bit_mask, index_sequence
from showledger.functions.dates import month_start
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null
from showledger.toolkit.graphs import page_rank
from showledger.toolkit.sequences import consecutive_pairs, top_n_per_group
from showledger.toolkit.sizing import limit_task_size

_BLOCK_DAYS = 32


def explode_genres(content: DataFrame) -> DataFrame:
    """Return one row per title and genre."""
    return content.select("content_id", "genre").distinct()


def primary_genres(content: DataFrame) -> DataFrame:
    """Return one row per title with its first genre in sort order, or null if it has none."""
    return content.groupBy("content_id").agg(F.min("genre").alias("genre"))


def title_durations(content: DataFrame) -> DataFrame:
    """Return one row per title with its maximum positive ``duration_min``, if any."""
    duration = F.col("duration_min")
    return content.groupBy("content_id").agg(
        F.max(F.when(duration > 0, duration)).alias("duration_min")
    )


def rolling_active_viewers(
    viewing_logs: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct viewers over trailing windows of ``spans`` days, per day with a view.

    Dates are bucketed into 32-day blocks. A user's activity in a block and the previous one is
    encoded as a 64-bit mask, which covers every window ending in that block. This pre-aggregates
    views before the only large shuffle and avoids duplicating them for each day of a window.
    """
    if not all(1 <= span <= _BLOCK_DAYS for span in spans):
        raise ValueError(f"A span must have 1 to {_BLOCK_DAYS} days")
    epoch_day = F.unix_date("date")
    block = F.floor(epoch_day / _BLOCK_DAYS)
    offset = F.pmod(epoch_day, F.lit(_BLOCK_DAYS))

    def encode_view(block_index: Column, bit: Column) -> Column:
        return F.struct(block_index.alias("block"), bit_mask(bit).alias("mask"))

    def is_active(span: int) -> Column:
        return (
            F.col("mask").bitwiseAND(
                bit_mask(F.col("offset") + (_BLOCK_DAYS + 1 - span), span)
            )
            != 0
        )

    view_date = F.date_from_unix_date(
        (F.col("block") * _BLOCK_DAYS + F.col("offset")).cast("int")
    )
    return (
        filter_not_null(viewing_logs, "user_id", "date")
        .select(
            "user_id",
            F.inline(
                F.array(
                    encode_view(block, offset + _BLOCK_DAYS),
                    encode_view(block + 1, offset),
                )
            ),
        )
        .groupBy("user_id", "block")
        .agg(F.bit_or("mask").alias("mask"))
        .select("block", "mask", F.explode(index_sequence(_BLOCK_DAYS)).alias("offset"))
        .groupBy(view_date.alias("view_date"))
        .agg(
            F.bool_or(is_active(1)).alias("has_view"),
            *(F.count_if(is_active(span)).alias(f"viewers_{span}d") for span in spans),
        )
        .filter("has_view")
        .drop("has_view")
    )


def top_titles_by_genre(
    viewing_logs: DataFrame, content: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` titles by watch time for each month and catalog genre."""
    monthly_totals = (
        filter_not_null(viewing_logs, "date")
        .groupBy("content_id", month_start("date").alias("month_start"))
        .agg(
            sum_or_zero("watch_time_m").alias("watch_minutes"),
            F.count_distinct("user_id").alias("unique_viewers"),
        )
        .join(explode_genres(content), "content_id")
    )
    order_by = [F.desc("watch_minutes"), F.asc("content_id")]
    return top_n_per_group(
        monthly_totals, ["month_start", "genre"], order_by, top_n
    ).select(
        "month_start", "genre", "place", "content_id", "watch_minutes", "unique_viewers"
    )


def title_completion(content: DataFrame, viewing_logs: DataFrame) -> DataFrame:
    """Compute the completion rate and mean share watched per title, including unwatched titles."""
    minutes = F.col("watch_time_m")
    completed = F.col("completed_views")
    abandoned = F.col("abandoned_views")
    view_stats = viewing_logs.groupBy("content_id").agg(
        F.count("*").alias("view_count"),
        F.count_if("completed").alias("completed_views"),
        F.count_if(~F.col("completed")).alias("abandoned_views"),
        F.avg(F.when(minutes >= 0, minutes)).alias("mean_minutes"),
    )
    return (
        title_durations(content)
        .join(view_stats, "content_id", "left")
        .fillna(0, ["view_count", "completed_views", "abandoned_views"])
        .withColumns(
            {
                "completion_rate": safe_divide(completed, completed + abandoned),
                "watched_share": safe_divide(
                    F.col("mean_minutes"), F.col("duration_min")
                ),
            }
        )
        .drop("mean_minutes")
    )


def count_title_transitions(viewing_logs: DataFrame) -> DataFrame:
    """Count distinct users who watched ``next_content_id`` directly after ``content_id``."""
    order_by = ["date", "log_id", "content_id"]
    return (
        consecutive_pairs(
            filter_not_null(viewing_logs, "user_id", *order_by), "user_id", order_by
        )
        .select(
            "user_id",
            "earlier.content_id",
            F.col("later.content_id").alias("next_content_id"),
        )
        .filter(F.col("content_id") != F.col("next_content_id"))
        .groupBy("content_id", "next_content_id")
        .agg(F.count_distinct("user_id").alias("user_count"))
    )


def top_next_titles(viewing_logs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` titles watched directly after each title, ranked by user count."""
    order_by = [F.desc("user_count"), F.asc("next_content_id")]
    with limit_task_size(viewing_logs):
        top_transitions = top_n_per_group(
            count_title_transitions(viewing_logs), ["content_id"], order_by, top_n
        )
        return checkpointed(
            top_transitions.select(
                "content_id", "place", "next_content_id", "user_count"
            )
        )


def title_centrality(viewing_logs: DataFrame) -> DataFrame:
    """Compute PageRank on the title transition graph, weighted by user count."""
    with limit_task_size(viewing_logs):
        edges = count_title_transitions(viewing_logs).toDF("source", "target", "weight")
        return page_rank(edges).withColumnRenamed("node", "content_id")

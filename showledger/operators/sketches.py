"""Estimates based on fixed-size sketches, which avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.constants import bit_mask, index_sequence
from showledger.functions.dates import month_start
from showledger.operators.marts import user_demographics
from showledger.operators.viewing import explode_genres
from showledger.toolkit.frames import filter_not_null
from showledger.toolkit.skew import lookup_join

# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HLL sketch. Values are hashed first because it ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(value), HLL_LG_CONFIG_K)


def estimate_dashboard_users(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the dashboard mart's total and paying users at a fraction of the mart's cost.

    Each subscription's payment months are pre-aggregated into bitmaps, 64 months per ``era``,
    so the joins shuffle about one row per subscription instead of one per payment. The bitmaps
    are lossless, so the counts are exact. A null month maps to a null ``era``.
    """
    month_index = F.year("payment_date") * 12 + F.month("payment_date") - 1
    payment_bitmaps = payments.groupBy(
        "subscription_id", F.floor(month_index / 64).alias("era")
    ).agg(
        F.bit_or(bit_mask(F.coalesce(F.pmod(month_index, F.lit(64)), F.lit(0)))).alias(
            "months"
        )
    )
    month_mask = F.coalesce("months", F.lit(1))
    owners = subscriptions.select("user_id", "subscription_id")
    subscribers = (
        lookup_join(owners, payment_bitmaps, "subscription_id", "left")
        .groupBy("user_id", "era")
        .agg(F.bit_or(month_mask).alias("months"))
    )
    decoded_index = (F.col("era") * 64 + F.col("bit")).cast("int")
    first_day = F.make_date(
        F.floor(decoded_index / 12), F.pmod(decoded_index, F.lit(12)) + 1, F.lit(1)
    )
    return (
        user_demographics(users)
        .distinct()
        .join(subscribers, "user_id", "left")
        .withColumn("bit", F.explode(index_sequence(64)))
        .filter(F.bit_get(month_mask, "bit") == 1)
        .groupBy(first_day.cast("timestamp_ntz").alias("month"), "country", "age_group")
        .agg(F.count("*").alias("total_users"), F.count("months").alias("paying_users"))
    )


def build_monthly_viewer_sketches(
    viewing_logs: DataFrame, content: DataFrame
) -> DataFrame:
    """Build one HLL sketch of ``viewers`` per catalog genre and month."""
    views = filter_not_null(viewing_logs, "user_id", "date").select(
        "content_id", "user_id", "date"
    )
    return (
        lookup_join(views, explode_genres(content), "content_id")
        .groupBy("genre", month_start("date").alias("month_start"))
        .agg(distinct_sketch(F.col("user_id")).alias("viewers"))
    )


def estimate_genre_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct viewers per genre by month, by year and for ``all``."""
    year = F.year("month_start")
    month = F.month("month_start")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period_name", F.explode(periods))
        .groupBy("genre", "period_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"))
    )


def watch_time_quantiles(viewing_logs: DataFrame, content: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of minutes per view for each catalog genre."""
    views = viewing_logs.filter(F.col("watch_time_m") >= 0).select(
        "content_id", "watch_time_m"
    )
    estimates = F.percentile_approx(
        "watch_time_m", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(views, explode_genres(content), "content_id")
        .groupBy("genre")
        .agg(
            F.count("*").alias("view_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], k: int = 1000
) -> DataFrame:
    """Find the values that make up at least ``1 / k`` of each string column's non-null rows.

    The first pass counts hash buckets instead of values (Park, Chen and Yu, SIGMOD 1995). A
    frequent value always hashes to a frequent bucket, so the second pass computes exact counts
    only for values in those buckets.
    """
    values_by_column = F.create_map(
        *(expr for name in columns for expr in (F.lit(name), F.col(name)))
    )
    occurrences = filter_not_null(
        df.select(F.explode(values_by_column).alias("key_name", "key_value")),
        "key_value",
    ).withColumn("bucket", F.pmod(F.xxhash64("key_value"), F.lit(16 * k)))
    is_frequent = F.col("count") * k >= F.col("total_views")
    frequent_buckets = (
        occurrences.groupBy("key_name", "bucket")
        .count()
        .withColumn("total_views", F.sum("count").over(Window.partitionBy("key_name")))
        .filter(is_frequent)
        .drop("count")
    )
    # Safe to broadcast: each column has at most k frequent buckets.
    return (
        occurrences.join(F.broadcast(frequent_buckets), ["key_name", "bucket"])
        .groupBy("key_name", "key_value", "total_views")
        .count()
        .filter(is_frequent)
        .select(
            "key_name", "key_value", F.col("count").alias("approx_views"), "total_views"
        )
    )

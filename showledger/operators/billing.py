"""Reports on collected revenue.

Unlike the marts, these take payment status into account and treat exact duplicate rows as a single
payment that was exported more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.business import (
    has_status,
    money_sum,
    safe_divide,
    sum_or_zero,
)
from showledger.functions.dates import month_start
from showledger.operators.attribution import payments_by_owner
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.sizing import limit_task_size
from showledger.toolkit.skew import HotKeys, lookup_join

_PAYER_MONTH = ("user_id", "month_start")


def find_double_charges(payments: DataFrame) -> DataFrame:
    """Find days on which a subscription paid the same positive amount more than once.

    Only distinct ``payment_id`` values count as separate charges.
    """
    return (
        filter_not_null(payments, "subscription_id", "payment_date")
        .filter(has_status("success") & (F.col("amount") > 0))
        .groupBy("subscription_id", "payment_date", "amount")
        .agg(F.count_distinct("payment_id").alias("charge_count"))
        .filter(F.col("charge_count") > 1)
        .withColumn("overcharged", F.col("amount") * (F.col("charge_count") - 1))
    )


def failed_payment_recovery(payments: DataFrame, grace_days: int = 45) -> DataFrame:
    """Count each month's failed payments and those whose subscription paid within ``grace_days``.

    A failure with no subscription or no date counts as unrecovered, the latter under a null month.
    Payments are pre-aggregated to one row per subscription and day, so the number of calendar days
    bounds the window partition used to find the next successful payment.
    """
    payment_date = F.col("payment_date")
    failures = F.col("failures")
    lookahead_window = Window.partitionBy("subscription_id").orderBy(
        payment_date.desc()
    )
    next_success_date = F.min(F.when(F.col("succeeded"), payment_date)).over(
        lookahead_window
    )
    recovered = F.when(F.col("wait_days") <= grace_days, failures)
    return (
        payments.distinct()
        .groupBy("subscription_id", payment_date)
        .agg(
            F.count_if(has_status("failed")).alias("failures"),
            F.bool_or(has_status("success") & F.isnotnull("subscription_id")).alias(
                "succeeded"
            ),
        )
        .withColumn("wait_days", F.datediff(next_success_date, payment_date))
        .filter(failures > 0)
        .groupBy(month_start(payment_date).alias("month_start"))
        .agg(
            F.sum(failures).alias("failed_payments"),
            sum_or_zero(recovered).alias("recovered_payments"),
            safe_divide(F.sum(recovered * F.col("wait_days")), F.sum(recovered)).alias(
                "mean_wait_days"
            ),
        )
    )


def revenue_movements(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Break down the month-over-month change in collected revenue by payer ``movement``.

    The movements are ``new``, ``returned`` (after a gap), ``paid_more``, ``paid_less``,
    ``paid_same`` and ``lapsed``. A month's ``revenue_change`` values sum to its total change in
    revenue. The report ends at the last month with a collected payment.
    """
    month = F.col("month_start")
    paid = F.col("paid")
    previous_paid = F.col("paid_before")
    user_window = Window.partitionBy("user_id").orderBy(month)
    is_consecutive_month = F.col("last_month") == F.add_months(month, -1)
    active_movement = (
        F.when(F.isnull("last_month"), "new")
        .when(~is_consecutive_month, "returned")
        .when(paid > previous_paid, "paid_more")
        .when(paid < previous_paid, "paid_less")
        .otherwise("paid_same")
    )
    lapsed_movement = F.when(
        ~F.col("next_month").eqNullSafe(F.add_months(month, 1)), "lapsed"
    )
    movements = F.array(
        _movement(
            month,
            active_movement,
            F.when(is_consecutive_month, paid - previous_paid).otherwise(paid),
        ),
        _movement(F.add_months(month, 1), lapsed_movement, -paid),
    )
    # An unpartitioned window is safe here: the aggregated report has at most six rows per month.
    final_month = F.max(F.when(F.col("movement") != "lapsed", month)).over(
        Window.partitionBy()
    )
    return (
        _collected_per_month(payments, subscriptions)
        .withColumns(
            {
                "paid_before": F.lag(paid).over(user_window),
                "last_month": F.lag(month).over(user_window),
                "next_month": F.lead(month).over(user_window),
            }
        )
        .select(F.inline(movements))
        .filter(F.isnotnull("movement"))
        .groupBy(month, "movement")
        .agg(
            F.count("*").alias("user_count"),
            money_sum("change").alias("revenue_change"),
        )
        .withColumn("is_observed", month <= final_month)
        .filter("is_observed")
        .drop("is_observed")
    )


def title_revenue(
    payments: DataFrame, subscriptions: DataFrame, viewing_logs: DataFrame
) -> DataFrame:
    """Allocate each payer's positive monthly payments to titles in proportion to minutes watched.

    Revenue from a payer with no views that month goes to a null title. Duplicate views count once.
    """
    views = (
        filter_not_null(viewing_logs, "user_id", "date", "content_id")
        .filter(F.col("watch_time_m") > 0)
        .withColumn("month_start", month_start("date"))
    )
    share = F.coalesce(F.col("minutes") / F.col("all_minutes"), F.lit(1.0))
    with limit_task_size(payments, subscriptions, viewing_logs):
        monthly_payments = _collected_per_month(
            payments.filter(F.col("amount") > 0), subscriptions
        )
        monthly_payments = monthly_payments.withColumn(
            "paid", F.col("paid").cast("double")
        )
        if hot_keys := HotKeys.find(views, "user_id"):
            skewed_inputs, regular_inputs = zip(
                hot_keys.partition(views),
                hot_keys.partition(checkpointed(monthly_payments)),
            )
            title_minutes = union_by_name(
                [
                    _paid_minutes_by_title_skewed(*skewed_inputs),
                    _paid_minutes_by_title(*regular_inputs),
                ]
            )
        else:
            title_minutes = _paid_minutes_by_title(views, monthly_payments)
        return checkpointed(
            title_minutes.groupBy("month_start", "content_id").agg(
                F.sum(F.col("paid") * share).alias("attributed_revenue"),
                F.count("*").alias("payer_count"),
            )
        )


def _paid_minutes_by_title(views: DataFrame, monthly_payments: DataFrame) -> DataFrame:
    """Return ``minutes`` per payer, month and title, with the month's ``all_minutes`` and ``paid``.

    A paid month with no views yields one row with a null title. Every step operates within a
    payer-month partition, so they share one shuffle and one sort.
    """
    month_window = Window.partitionBy(*_PAYER_MONTH)
    title_window = Window.partitionBy(*_PAYER_MONTH, "content_id")
    dedup_window = title_window.orderBy(
        *views.drop(*_PAYER_MONTH, "content_id").columns
    )
    totals = {
        "all_minutes": F.sum("minutes").over(month_window),
        "paid": F.max("paid").over(month_window),
    }
    return (
        union_by_name([views, monthly_payments])
        .repartition(*_PAYER_MONTH)
        .withColumns(
            {
                "position": F.row_number().over(dedup_window),
                "rank": F.rank().over(dedup_window),
            }
        )
        # Deduplicate: identical views tie, so only the first has a row number equal to its rank.
        .filter(F.col("position") == F.col("rank"))
        .withColumn("minutes", F.sum("watch_time_m").over(title_window))
        .filter(F.col("position") == 1)
        .select(*_PAYER_MONTH, "content_id", "minutes", "paid")
        .withColumns(totals)
        .filter(
            F.isnotnull("paid") & (F.isnotnull("content_id") | F.isnull("all_minutes"))
        )
    )


def _paid_minutes_by_title_skewed(
    views: DataFrame, monthly_payments: DataFrame
) -> DataFrame:
    """Compute ``_paid_minutes_by_title`` for hot keys.

    Shuffles at each step so that no single task processes an entire payer-month.
    """
    payer_month = F.struct(*_PAYER_MONTH).alias("payer_month")
    title_minutes = checkpointed(
        views.distinct()
        .groupBy(payer_month, "content_id")
        .agg(F.sum("watch_time_m").alias("minutes"))
    )
    monthly_totals = checkpointed(
        union_by_name([monthly_payments.select(payer_month, "paid"), title_minutes])
        .groupBy("payer_month")
        .agg(F.sum("paid").alias("paid"), F.sum("minutes").alias("all_minutes"))
        .filter(F.isnotnull("paid"))
    )
    months_without_views = monthly_totals.filter(F.isnull("all_minutes"))
    return union_by_name(
        [
            lookup_join(title_minutes, monthly_totals, "payer_month"),
            months_without_views,
        ]
    ).select("payer_month.*", "content_id", "minutes", "paid", "all_minutes")


def _collected_per_month(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Sum successful payments as ``paid`` per subscription owner and month."""
    successful_payments = filter_not_null(payments, "payment_date", "amount").filter(
        has_status("success")
    )
    # Detect hot subscription keys before deduplication, which would shuffle entire rows.
    key_counts = successful_payments.select("subscription_id", F.lit(1).alias("count"))
    return (
        payments_by_owner(
            successful_payments.distinct(), subscriptions, key_counts=key_counts
        )
        .groupBy("user_id", month_start("payment_date").alias("month_start"))
        .agg(F.sum("amount").alias("paid"))
    )


def _movement(month: Column, movement: Column, change: Column) -> Column:
    return F.struct(
        month.alias("month_start"), movement.alias("movement"), change.alias("change")
    )

"""Predict which subscribers will have churned one horizon after a cutoff date.

The model trains on earlier cutoffs, spaced one horizon apart, whose labels are known by the scoring
cutoff. ``horizons_ago`` indexes them, with 0 for the scoring cutoff. Activity features use a
lookback of one horizon, so every view and payment maps to one cutoff and is read once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.business import has_status
from showledger.functions.constants import index_sequence
from showledger.model import PAYMENTS, SUBSCRIPTIONS, USERS, VIEWING_LOGS, Layer
from showledger.operators.attribution import payments_by_owner
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.skew import lookup_join

# Weight of the prior, in examples, when smoothing a plan's churn rate towards the overall rate.
PRIOR_EXAMPLES = 50
RECENT_DAYS = 30


@dataclass(frozen=True)
class Timeline:
    """The scoring cutoff, prediction horizon and number of earlier cutoffs used for training."""

    cutoff: date
    horizon_days: int = 90
    training_cutoffs: int = 4

    def day(self, horizons_ago: Column) -> Column:
        return F.date_sub(F.lit(self.cutoff), horizons_ago * self.horizon_days)

    def at_every_cutoff(self, df: DataFrame) -> DataFrame:
        cutoff_indices = index_sequence(self.training_cutoffs + 1)
        return df.withColumn("horizons_ago", F.explode(cutoff_indices))

    def at_next_cutoff(self, events: DataFrame, date_column: str) -> DataFrame:
        """Assign each event to the first cutoff on or after it, and add ``days_before`` that."""
        lookback_days = self.horizon_days * (self.training_cutoffs + 1)
        cutoff = F.lit(self.cutoff)
        age_days = F.datediff(cutoff, date_column)
        return events.filter(
            F.col(date_column).between(F.date_sub(cutoff, lookback_days - 1), cutoff)
        ).withColumns(
            {
                "horizons_ago": F.floor(age_days / self.horizon_days).cast("int"),
                "days_before": age_days % self.horizon_days,
            }
        )


def score_churn(silver: Layer, timeline: Timeline) -> DataFrame:
    """Return a ``churn_score`` and the ``churned`` label for each user subscribed at the cutoff.

    Data after the cutoff never affects a score; ``churned`` is included for evaluation only.
    """
    examples = _with_plan_effect(checkpointed(_build_examples(silver, timeline)))
    training = examples.filter(F.col("horizons_ago") > 0)
    return examples.filter(F.col("horizons_ago") == 0).select(
        "user_id", "churned", _fit_logistic_regression(training).alias("churn_score")
    )


def _build_examples(silver: Layer, timeline: Timeline) -> DataFrame:
    """Build point-in-time features and a churn label for each cutoff and active subscriber."""
    as_of_date = timeline.day(F.col("horizons_ago"))
    label_date = timeline.day(F.col("horizons_ago") - 1)
    start = F.col("start_date")
    end = F.col("end_date")
    days_before = F.col("days_before")
    example_keys = ["user_id", "horizons_ago"]
    # Hash the plan name, since aggregating a string would make Spark sort all the fact rows.
    plan_hash = F.xxhash64(F.lower(F.trim("plan")))

    def is_active_on(day: Column) -> Column:
        return (start <= day) & (end.isNull() | (end >= day))

    subscriptions = filter_not_null(silver[SUBSCRIPTIONS], "user_id", "start_date")
    periods = timeline.at_every_cutoff(subscriptions).filter(
        is_active_on(as_of_date) | is_active_on(label_date)
    )
    signups = timeline.at_every_cutoff(silver[USERS]).filter(
        F.col("signup_date") <= as_of_date
    )
    started_subscriptions = subscriptions.filter(start <= timeline.cutoff)
    payments = payments_by_owner(
        silver[PAYMENTS], started_subscriptions, "payment_status"
    )
    views = timeline.at_next_cutoff(silver[VIEWING_LOGS], "date")
    facts = [
        periods.select(*example_keys, "plan", "start_date", "end_date"),
        signups.select(*example_keys, "signup_date"),
        timeline.at_next_cutoff(payments, "payment_date").select(
            *example_keys, "payment_status"
        ),
        views.select(*example_keys, "days_before"),
    ]
    return (
        union_by_name(facts)
        .groupBy(*example_keys)
        .agg(
            (F.count_if(is_active_on(label_date)) == 0).alias("churned"),
            F.min(F.when(is_active_on(as_of_date), plan_hash)).alias("plan"),
            F.max(
                F.when(is_active_on(as_of_date), F.datediff(as_of_date, start))
            ).alias("tenure_days"),
            F.count_if(is_active_on(as_of_date) & ~end.eqNullSafe(as_of_date)).alias(
                "open_subscriptions"
            ),
            F.max(F.datediff(as_of_date, "signup_date")).alias("account_days"),
            F.count_if(has_status("failed")).alias("failed_payments"),
            F.count(days_before).alias("views"),
            F.count_if(days_before < RECENT_DAYS).alias("recent_views"),
            F.coalesce(F.min(days_before), F.lit(timeline.horizon_days)).alias(
                "idle_days"
            ),
        )
        .filter(F.col("tenure_days").isNotNull())
    )


def _with_plan_effect(examples: DataFrame) -> DataFrame:
    """Target-encode each plan as its churn log-odds ratio to all training data, or 0 if unseen."""
    training = examples.filter(F.col("horizons_ago") > 0)
    churn_count = F.count_if("churned")
    (overall_rate,) = training.agg((churn_count + 1) / (F.count("*") + 2)).first()
    plan_rate = (churn_count + PRIOR_EXAMPLES * overall_rate) / (
        F.count("*") + PRIOR_EXAMPLES
    )
    effect = F.log(
        plan_rate / (1 - plan_rate) * (1 - overall_rate) / overall_rate
    ).alias("plan_effect")
    plan_effects = checkpointed(training.groupBy("plan").agg(effect))
    return lookup_join(examples, plan_effects, "plan", "left").fillna(
        {"plan_effect": 0.0}
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression and return a column expression for the predicted probability."""
    if training.isEmpty():
        return F.lit(0.5)
    count_features = [
        F.col("tenure_days"),
        F.coalesce("account_days", "tenure_days"),
        F.least("idle_days", "tenure_days"),
        *map(F.col, ("open_subscriptions", "failed_payments", "views", "recent_views")),
    ]
    features = [*map(F.log1p, count_features), F.col("plan_effect")]
    model = LogisticRegression(family="binomial", regParam=0.002, tol=1e-5).fit(
        training.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("churned").cast("double").alias("label"),
        )
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from showledger.model import PAYMENTS, SUBSCRIPTIONS, USERS
from showledger.operators import quarantine, rules
from tests.support import assert_same_rows, make_df


def test_quarantine_cascades_to_dependent_rows(spark):
    users = [("adult", 30), ("infant", 2), ("unknown", None), (None, 30)]
    subscriptions = [(1, "adult"), (2, "infant"), (3, None)]
    payments = [(10, 1, "5"), (11, 1, "-5"), (12, 2, "5"), (13, 99, "5")]
    bronze = {
        USERS: [(user_id, None, None, age, None) for user_id, age in users],
        SUBSCRIPTIONS: [(*row, *[None] * 4) for row in subscriptions],
        PAYMENTS: [(*ids, Decimal(amount), *[None] * 4) for *ids, amount in payments],
    }
    flagged_dfs = quarantine.add_quarantine_reasons(
        {e: make_df(spark, e.schema, rows) for e, rows in bronze.items()}
    )
    first_value = F.regexp_extract("row_data", ':"?([^",]*)', 1)
    assert_same_rows(
        quarantine.get_quarantined_rows(flagged_dfs).select(
            "table_name", first_value, "reason"
        ),
        [
            ("bronze.users", "infant", rules.AGE_RANGE_RULE.reason),
            ("bronze.users", "unknown", quarantine.MISSING_AGE),
            ("bronze.users", "null", quarantine.MISSING_ID),
            ("bronze.subscriptions", "2", quarantine.INVALID_USER),
            ("bronze.subscriptions", "3", quarantine.INVALID_USER),
            ("bronze.payments", "11", rules.AMOUNT_RULE.reason),
            ("bronze.payments", "12", quarantine.INVALID_SUBSCRIPTION),
            ("bronze.payments", "13", quarantine.INVALID_SUBSCRIPTION),
        ],
    )

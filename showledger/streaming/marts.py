"""Streaming marts that stay exact with out-of-order and arbitrarily late data.

No watermarks are used: late rows must be counted, and a single far-future date would expire all
state. The marts are small, so each micro-batch writes a full snapshot of the gold table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showledger.functions.business import money_sum, sum_or_zero
from showledger.functions.dates import month_timestamp
from showledger.model import MONEY_TOTAL, VIEWING_LOGS
from showledger.operators import marts
from showledger.plans.gold import CONTENT_MART, REVENUE_MART
from showledger.sources.warehouse import Warehouse
from showledger.streaming.runtime import (
    configure_stream_writer,
    for_each_batch,
    read_batches,
    use_rocksdb_state_store,
    write_batch,
    await_streams,
)
from showledger.toolkit.frames import filter_not_null

DAILY_VIEWING_TABLE = "gold.daily_viewing"

_CONTENT_CATALOG_TABLE = "stream_state.catalog"
_MATCHED_PAYMENTS_TABLE = "stream_state.matched_payments"


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every row of a hot key to one task, whereas an aggregation combines
    them before the shuffle. A key is new if its earliest and latest batch timestamps are equal.
    """
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *measures)
        .filter("is_new")
        .drop("is_new")
    )


def maintain_content_metrics(
    warehouse: Warehouse,
    viewing_logs_df: DataFrame,
    content_df: DataFrame,
    sample_views_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the genre mart from a silver viewing log stream and a static catalog.

    The content catalog is aggregated and stored at startup, and no micro-batch shuffles it. If it
    is too large to broadcast, ``sample_views_df``, a static table such as last week's views,
    identifies the skewed titles that must be distributed across several tasks.
    """

    def compute_delta(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("genre").agg(
            F.count("user_id").alias("unique_viewers"),
            F.sum("minutes").alias("total_watch_time"),
        )

    catalog_df = warehouse.replace(
        _CONTENT_CATALOG_TABLE, marts.title_genre_counts(content_df)
    )
    views_df = marts.genre_views(
        viewing_logs_df, catalog_df, sample_views_df.groupBy("content_id").count()
    )
    updates_df = _new_users_and_sums(views_df, "genre", "minutes")
    return _accumulate_batch_deltas(
        warehouse, CONTENT_MART.table, updates_df, compute_delta, every
    )


def maintain_revenue_metrics(
    warehouse: Warehouse,
    payments_df: DataFrame,
    subscriptions_df: DataFrame,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally update the revenue mart from silver payment and subscription streams.

    Either side may arrive first. One query runs the stream-stream join and writes new matches, and
    a second adds them to the mart. Both look up state by key, so a micro-batch's cost depends on its
    size rather than on the history. Both sides are pre-aggregated to reduce skew on the join key.
    """

    def compute_delta(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("month").agg(
            money_sum("revenue").alias("total_revenue"),
            F.count("user_id").alias("paying_users"),
        )

    month = month_timestamp("payment_date").alias("month")
    amount = F.col("amount")
    charges_df = _pre_aggregate(
        payments_df.select("subscription_id", month, amount.cast(MONEY_TOTAL))
    )
    row_count = F.lit(1).cast("bigint").alias("copies")
    subscribers_df = _pre_aggregate(
        subscriptions_df.select("subscription_id", "user_id", row_count)
    )
    matched_df = charges_df.join(subscribers_df, "subscription_id").select(
        "month", "user_id", (amount * F.col("copies")).alias("revenue")
    )
    matched_path = warehouse.folder(_MATCHED_PAYMENTS_TABLE)
    join_query = configure_stream_writer(
        matched_df.writeStream, warehouse, _MATCHED_PAYMENTS_TABLE, every
    ).start(matched_path, "parquet")
    if every is None:
        await_streams(join_query)

    reader = warehouse.spark.readStream.schema(matched_df.schema).option(
        "maxFileAge", "36500d"
    )
    updates_df = _new_users_and_sums(reader.parquet(matched_path), "month", "revenue")
    return [
        join_query,
        _accumulate_batch_deltas(
            warehouse, REVENUE_MART.table, updates_df, compute_delta, every
        ),
    ]


def _pre_aggregate(df: DataFrame) -> DataFrame:
    """Sum the last column, grouped by the other columns, within each Arrow batch.

    Spark's built-in aggregation cannot be used before the stream-stream join.
    """
    *keys, measure = df.columns

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(measure, "sum")])
            )
            yield from partial_sums.rename_columns([*keys, measure]).to_batches()

    return filter_not_null(df, keys[0]).mapInArrow(
        aggregate_batches, df.schema.toNullable()
    )


def _new_users_and_sums(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Emit each key's first-seen users and its sum of ``measure`` for each micro-batch.

    Each row is exploded into two: one grouped by user, which is emitted only once per key, and one
    carrying the measure, which is grouped by batch timestamp and so is always emitted.
    """
    by_user = F.col("by_user")
    exploded_df = df.withColumn("by_user", F.explode(F.lit([True, False]))).select(
        key,
        F.when(by_user, F.col("user_id")).alias("user_id"),
        F.when(~by_user, F.current_timestamp()).alias("batch"),
        F.when(~by_user, F.col(measure)).alias(measure),
    )
    return deduplicate_stream(
        exploded_df, [key, "user_id", "batch"], F.sum(measure).alias(measure)
    )


def maintain_daily_viewing(
    warehouse: Warehouse, viewing_logs_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily views, minutes and completions from deduplicated logs.

    Nearly every log is distinct, so deduplicating by aggregation would hold a whole micro-batch in
    memory. Instead, each log is checked against the on-disk state store as it is processed.
    """

    def compute_delta(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(F.col("date").alias("view_date")).agg(
            F.count("*").alias("view_count"),
            sum_or_zero("watch_time_m").alias("watch_minutes"),
            F.count_if("completed").alias("completed_views"),
        )

    logs_df = filter_not_null(viewing_logs_df, "date").select(
        *VIEWING_LOGS.columns, "completed"
    )
    deduplicated_df = _deduplicate_arrow_batches(logs_df).dropDuplicates()
    with use_rocksdb_state_store(viewing_logs_df.sparkSession):
        return _accumulate_batch_deltas(
            warehouse, DAILY_VIEWING_TABLE, deduplicated_df, compute_delta, every
        )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, so heavily repeated rows do not skew the shuffle."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def _accumulate_batch_deltas(
    warehouse: Warehouse,
    mart_table: str,
    stream_df: DataFrame,
    compute_delta: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Add each micro-batch's delta, a key column followed by measures, to a mart.

    The delta is added to the previous batch's totals rather than to the mart itself, which makes
    batch retries idempotent.
    """
    totals_table = f"stream_state.{mart_table.partition('.')[2]}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = compute_delta(batch_df)
        if batch_id > 0:
            key_field, *measure_fields = totals_df.schema
            previous_totals_df = read_batches(
                warehouse, totals_table, batch_id - 1, batch_id - 1
            )
            totals_df = (
                totals_df.unionByName(previous_totals_df)
                .groupBy(key_field.name)
                .agg(
                    *(
                        F.sum(m.name).cast(m.dataType).alias(m.name)
                        for m in measure_fields
                    )
                )
            )
        warehouse.publish(
            mart_table, write_batch(warehouse, totals_table, batch_id, totals_df)
        )

    return for_each_batch(stream_df, process_batch, warehouse, mart_table, every)

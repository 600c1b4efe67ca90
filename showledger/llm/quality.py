"""Document quality filter combining two fixed rules with an isolation forest over text statistics.

Symbols, all-caps text and keyword lists have no individual thresholds. The forest detects documents
whose statistics are jointly anomalous, and labelled documents calibrate the anomaly threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.llm.batches import Columns, map_batches, map_text_slices, text_slices
from showledger.llm.identity import select_id_and_text
from showledger.llm.isolation_forest import IsolationForest
from showledger.llm.rule_statistics import (
    STATISTICS,
    Statistics,
    compute_features,
    compute_text_statistics,
)
from showledger.toolkit.checkpoints import checkpointed, scratch_tables
from showledger.toolkit.executors import share_library
from showledger.toolkit.frames import filter_not_null

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
_PREDICTION_SCHEMA = "base_failed boolean, kept boolean, anomaly_score double"
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Filter settings. ``training_rows`` caps the random labelled sample used to fit the forest."""

    min_words: int = 50
    max_repeat_percent: int = 50
    training_rows: int = 20_000
    trees: int = 200
    rows_per_tree: int = 256
    seed: int = 0


@dataclass(frozen=True)
class QualityFilter:
    rules: QualityRules
    forest: IsolationForest
    threshold: float = 1.0

    @classmethod
    def fit(
        cls, statistics: DataFrame, labels: DataFrame, rules: QualityRules
    ) -> QualityFilter:
        """Train the forest and choose the threshold that minimizes errors over all labelled rows.

        ``labels`` has ``doc_id`` and ``quality`` (0 means bad). Labels with a null in either column
        are ignored, and the lowest label is used for duplicate ids. If there are no bad examples,
        the forest rejects nothing.
        """
        valid_labels = filter_not_null(labels, "doc_id", "quality").groupBy("doc_id")
        valid_labels = valid_labels.agg((F.min("quality") <= 0).alias("is_bad"))
        with scratch_tables(labels.sparkSession) as checkpoint:
            # Checkpoint so the join reads two plain shuffles and Spark can split skewed ids.
            labelled = checkpoint(statistics.join(checkpoint(valid_labels), "doc_id"))
            features = compute_features(
                _to_numpy_arrays(
                    _sample_training_rows(labelled, rules.training_rows, rules.seed)
                )
            )
            forest = IsolationForest(
                features, rules.trees, rules.rows_per_tree, rules.seed
            )
            return cls(
                rules, forest, _find_best_threshold(cls(rules, forest).judge(labelled))
            )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``anomaly_score`` to ``compute_rule_statistics`` rows."""

        def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                input_columns = dict(zip(batch.schema.names, batch.columns))
                yield input_columns | self._verdicts(_to_numpy_arrays(batch))

        return map_batches(
            statistics,
            predict_batches,
            f"{statistics.schema.toDDL()}, {_PREDICTION_SCHEMA}",
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return passing rows with all columns, recomputing statistics to avoid shuffling text."""

        def passes_filter(texts: pa.Array) -> pa.Array:
            keep_masks = [
                self._verdicts(compute_text_statistics(texts[chunk]))["kept"]
                for chunk in text_slices(texts)
            ]
            return pa.array(np.concatenate(keep_masks))

        share_library(docs.sparkSession.sparkContext)
        return docs.filter(
            F.arrow_udf(passes_filter, "boolean")(F.col("text").cast("string"))
        )

    def _verdicts(self, statistics: Statistics) -> dict[str, np.ndarray]:
        n_words = statistics["n_words"]
        n_repeat_words = statistics["n_repeat_words"]
        base_failed = n_words < self.rules.min_words
        base_failed |= 100 * n_repeat_words > self.rules.max_repeat_percent * n_words
        scores = self.forest.scores(compute_features(statistics))
        keep_mask = ~base_failed & (scores <= self.threshold)
        return {"base_failed": base_failed, "kept": keep_mask, "anomaly_score": scores}


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns for every row."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], **compute_text_statistics(batch["text"])}

    return map_text_slices(
        select_id_and_text(docs), compute_batch_statistics, _STATISTICS_SCHEMA
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit a filter on the labelled documents and return every row's statistics and prediction.

    Each row is scored on its full text regardless of id, so duplicates get the same result. Null or
    empty text has no words and fails the fixed rules. A score equal to the threshold passes. Empty
    input produces no rows, and other columns are ignored.
    """
    statistics = checkpointed(compute_rule_statistics(docs))
    return QualityFilter.fit(statistics, labels, rules).judge(statistics)


def drop_low_quality_docs(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    return QualityFilter.fit(compute_rule_statistics(docs), labels, rules).keep(docs)


def _sample_training_rows(labelled: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Sample rows by id hash, prefiltering so no task sorts far more than ``sample_size`` rows."""
    sample_key = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(1, labelled.count()))
    )
    return (
        labelled.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, *STATISTICS)
        .limit(sample_size)
        .toArrow()
    )


def _find_best_threshold(predictions: DataFrame) -> float:
    """Return the median of the thresholds that minimize errors on rows passing the fixed rules."""
    score_bin = F.ceil(F.col("anomaly_score") * _THRESHOLD_STEPS)
    good_counts, bad_counts = counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    histogram = (
        predictions.filter("NOT base_failed").groupBy("is_bad", score_bin).count()
    )
    for is_bad, bin_idx, count in histogram.collect():
        counts[int(is_bad), bin_idx] = count
    if not bad_counts.any():
        return 1.0
    errors = (good_counts.sum() - good_counts.cumsum()) + bad_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        float(best_bins[len(best_bins) // 2 if good_counts.any() else -1])
        / _THRESHOLD_STEPS
    )


def _to_numpy_arrays(batch: pa.RecordBatch | pa.Table) -> Statistics:
    return {name: batch[name].to_numpy() for name in STATISTICS}

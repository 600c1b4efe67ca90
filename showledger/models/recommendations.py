"""Recommend unwatched titles based on the viewing history of all users.

A title's score for a user is the maximum of three signals:

* genre affinity: the user's share of titles in its genre, times its share of that genre's viewers;
* sequel: the share of viewers who watched it next after the user's latest title, if high enough;
* popularity: a weak prior from its share of all viewers, which gives every title a score.

The result is the exact top k by that score, without scoring every user-title pair. Titles are
ranked within groups (the ``shelf`` column), one per genre and one for the whole catalog. If a user
has watched n titles in a group, its k best unwatched titles are among the first n + k, so lower
ranks can be pruned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.operators.viewing import primary_genres, count_title_transitions
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.sequences import top_n_per_group, with_row_number
from showledger.toolkit.sizing import limit_task_size
from showledger.toolkit.skew import lookup_join, target_partition_count

POPULARITY_WEIGHT = 0.05
# Minimum share of a title's viewers who must watch another title next for it to count as a sequel.
SEQUEL_SHARE = 0.05
# Added to that share's denominator so that a single viewer of a rare title cannot create a sequel.
SEQUEL_SMOOTHING = 25

_CATALOG = "catalog"
_RANKS_PER_RUN = 10_000


def recommend_titles(
    viewing_logs: DataFrame, content: DataFrame, cutoff: date, places: int = 10
) -> DataFrame:
    """Return the top ``places`` unwatched titles for each user with a view before ``cutoff``.

    Only titles that other users watched before ``cutoff`` are candidates.
    """
    with limit_task_size(viewing_logs, content):
        return checkpointed(
            _recommend_unseen_titles(viewing_logs, content, cutoff, places)
        )


def _recommend_unseen_titles(
    viewing_logs: DataFrame, content: DataFrame, cutoff: date, places: int
) -> DataFrame:
    logs = filter_not_null(viewing_logs, "user_id").filter(F.col("date") < cutoff)
    logs = logs.select("user_id", "content_id", "date", "log_id")
    views = checkpointed(lookup_join(logs, primary_genres(content), "content_id"))
    watched = checkpointed(views.select("user_id", "content_id", "genre").distinct())
    viewer_counts = checkpointed(
        watched.groupBy("content_id", "genre").agg(F.count("*").alias("viewers"))
    )
    ranked_titles = checkpointed(_rank_titles(viewer_counts))

    candidates = (
        union_by_name(
            [
                _popularity_candidates(watched, ranked_titles, places),
                _sequel_candidates(views, viewer_counts),
            ]
        )
        .unionByName(
            watched.select("user_id", "content_id", F.lit(None).alias("score"))
        )
        .groupBy("user_id", "content_id")
        .agg(
            F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("is_seen")
        )
        .filter(~F.col("is_seen"))
    )
    recommendations = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), F.asc("content_id")], places
    )
    return recommendations.select("user_id", "place", "content_id", "score")


def _ranking_groups() -> Column:
    """Explode each row into two ranking groups: its genre and the whole catalog."""
    genre_group = F.concat_ws(":", F.lit("genre"), "genre")
    return F.explode(F.array(genre_group, F.lit(_CATALOG))).alias("shelf")


def _rank_key(rank: Column) -> Column:
    return F.struct("shelf", rank.cast("int").alias("rank")).alias("slot")


def _rank_titles(viewer_counts: DataFrame) -> DataFrame:
    """Return each title's rank key (``slot``) and viewer ``share`` within each ranking group."""
    titles_by_group = viewer_counts.select("content_id", "viewers", _ranking_groups())
    group_totals = titles_by_group.groupBy("shelf").agg(
        F.sum("viewers").alias("audience")
    )
    ranked = with_row_number(
        titles_by_group, "shelf", [F.desc("viewers"), F.asc("content_id")], "rank"
    )
    return lookup_join(ranked, group_totals, "shelf").select(
        _rank_key(F.col("rank")),
        "content_id",
        (F.col("viewers") / F.col("audience")).alias("share"),
    )


def _popularity_candidates(
    watched: DataFrame, slots: DataFrame, places: int
) -> DataFrame:
    """Score the top titles in each group a user has watched from, by genre affinity or popularity.

    Any single group supplies ``places`` unwatched titles scoring at least as high as the title at
    rank ``depth``. The highest such score is a threshold (``bar``) that prunes most candidates
    before the shuffle.
    """
    user_window = Window.partitionBy("user_id")
    watched_count = F.col("count")
    max_rank = F.col("depth")
    batch_start = F.col("first")
    group_weight = F.when(F.col("shelf") == _CATALOG, POPULARITY_WEIGHT).otherwise(
        watched_count / F.max(watched_count).over(user_window)
    )
    score = (F.col("taste") * F.col("share")).alias("score")
    group_counts = checkpointed(
        watched.select("user_id", _ranking_groups()).groupBy("user_id", "shelf").count()
    )
    rank_limits = group_counts.select(
        "*", (watched_count + places).alias("depth"), _rank_key(watched_count + places)
    )
    # A user who has watched most of the catalog needs many ranks, so batch them to limit skew.
    batch_ranks = F.sequence(
        batch_start, F.least(max_rank, batch_start + _RANKS_PER_RUN - 1)
    )
    batches = checkpointed(
        lookup_join(rank_limits, slots, "slot", "left")
        .withColumn("taste", group_weight)
        .withColumn("bar", F.coalesce(F.max(score).over(user_window), F.lit(0.0)))
        .select("user_id", "shelf", "taste", "bar", max_rank)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_RUN)))
        )
    )
    candidate_ranks = (
        batches.repartition(target_partition_count(watched), "user_id", "first")
        .withColumn("rank", F.explode(batch_ranks))
        .select("user_id", _rank_key(F.col("rank")), "taste", "bar")
    )
    return (
        lookup_join(candidate_ranks, slots, "slot")
        .filter(score >= F.col("bar"))
        .select("user_id", "content_id", score)
    )


def _sequel_candidates(views: DataFrame, viewer_counts: DataFrame) -> DataFrame:
    """Return the scored sequels of each user's most recently watched title."""
    # The titles with the most viewers are also the hot keys of both joins.
    key_counts = viewer_counts.withColumnRenamed("viewers", "count")
    sequels = checkpointed(
        lookup_join(
            count_title_transitions(views),
            viewer_counts.drop("genre"),
            "content_id",
            key_counts=key_counts,
        )
        .withColumn(
            "score", F.col("user_count") / (F.col("viewers") + SEQUEL_SMOOTHING)
        )
        .filter(F.col("score") >= SEQUEL_SHARE)
    )
    latest_titles = views.groupBy("user_id").agg(
        F.max(F.struct("date", "log_id", "content_id"))["content_id"].alias(
            "content_id"
        )
    )
    return lookup_join(
        latest_titles, sequels, "content_id", key_counts=key_counts
    ).select("user_id", F.col("next_content_id").alias("content_id"), "score")

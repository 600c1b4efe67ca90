"""Cluster viewers by the distribution of their watch time across genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.model import build_schema
from showledger.operators.viewing import primary_genres
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null
from showledger.toolkit.sequences import with_row_number
from showledger.toolkit.skew import lookup_join


def viewer_segments(
    viewing_logs: DataFrame, content: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each viewer's ``watch_minutes`` and zero-based k-means ``segment``.

    Only views with a positive watch time and a title with a known genre are included.
    """
    profiles = checkpointed(genre_profiles(viewing_logs, content))
    if profiles.isEmpty():
        return profiles.select("user_id", "watch_minutes", F.lit(0).alias("segment"))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=1e-3,
        featuresCol="shares",
        predictionCol="segment",
    )
    return (
        kmeans.fit(profiles)
        .transform(profiles)
        .select("user_id", "watch_minutes", "segment")
    )


def genre_profiles(viewing_logs: DataFrame, content: DataFrame) -> DataFrame:
    """Return each viewer's ``watch_minutes`` and a sparse vector of ``shares`` over all genres."""
    titles = checkpointed(filter_not_null(primary_genres(content), "genre"))
    genres = titles.select("genre", F.lit("all").alias("catalog")).distinct()
    genres = checkpointed(
        with_row_number(genres, "catalog", [F.asc("genre")], "number")
    )
    genre_indices = lookup_join(titles, genres, "genre").select(
        "content_id", (F.col("number") - 1).cast("int").alias("dimension")
    )

    views = filter_not_null(viewing_logs, "user_id").filter(F.col("watch_time_m") > 0)
    views = views.select("user_id", "content_id", "watch_time_m")
    shares = F.transform(
        "by_genre.minutes", lambda minutes: minutes / F.col("watch_minutes")
    )
    vector = _sparse_vector(genres.count(), F.col("by_genre.dimension"), shares)
    return (
        lookup_join(views, checkpointed(genre_indices), "content_id")
        .groupBy("user_id", "dimension")
        .agg(F.sum("watch_time_m").alias("minutes"))
        .groupBy("user_id")
        .agg(
            F.sum("minutes").alias("watch_minutes"),
            F.sort_array(F.collect_list(F.struct("dimension", "minutes"))).alias(
                "by_genre"
            ),
        )
        .select("user_id", "watch_minutes", vector.alias("shares"))
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no built-in function for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(F.to_json(F.struct(vector)), build_schema(vector=VectorUDT()))[
        "vector"
    ]

"""Songs for every listener that they have not played yet, learned from what all listeners play."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions.keys import sequence_key
from starforge.plans.events import user_plays
from starforge.session import checkpoint_root, materialize, prepare

# The first moment not learned from: 2018-11-23 UTC, in epoch milliseconds.
LEARN_BEFORE_MS = 1_542_931_200_000
SONGS_EACH = 10
SONG = ["song", "artist"]


# Songs scored at a time, and listeners that go to one task with them.
SONG_BLOCK = 16_384
LISTENER_BLOCK = 2_048
# Scores are rounded to single precision, so bounds on them are taken a little wider.
SLACK = 1 + 1e-4
BEST = "listener long, song_no long, rating float"


def _norm(features: str = "features") -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x * x))


def _score_blocks(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every row, a block of listeners and one of songs: each listener's ``top`` best new songs of at least their floor."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                values = {name: batch.column(name)[n].values for name in batch.schema.names}
                song_no, listener, floor = (values[c].to_numpy() for c in ("song_no", "listener", "floor"))
                songs = values["song_factors"].to_numpy().reshape(len(song_no), -1)
                tastes = values["listener_factors"].to_numpy().reshape(len(listener), -1)
                for start in range(0, len(listener), 256):
                    part = slice(start, start + 256)
                    scores = tastes[part] @ songs.T
                    known = values["known"][part]
                    rows = np.repeat(np.arange(len(scores)), known.value_lengths().to_numpy())
                    scores[rows, known.flatten().to_numpy()] = -np.inf
                    some = np.flatnonzero(scores.max(axis=1) >= floor[part])
                    scores, least = scores[some], floor[part][some]
                    if len(song_no) > top:
                        least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top])
                    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                    rating = scores[row, column]
                    order = np.lexsort((song_no[column], -rating, row))
                    row, column, rating = row[order], column[order], rating[order]
                    first = np.arange(len(row)) - np.searchsorted(row, row) < top
                    found = listener[part][some][row[first]], song_no[column[first]], rating[first]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["listener", "song_no", "rating"])

    return score


def best_new_songs(
    tastes: DataFrame, factors: DataFrame, known: DataFrame, top: int, block_size: int = SONG_BLOCK
) -> DataFrame:
    """``(listener, song_no, rating)``: at least the ``top`` highest products of factors, without ``known`` pairs.

    Songs are scored in blocks, those with the longest factors first.  No product is
    larger than the product of both lengths, so once a listener has ``top`` songs from
    the first block, they skip every later block whose songs are too short to beat them.
    """
    placed = sequence_key(factors.withColumn("norm", _norm()), "place", order=[F.desc("norm"), F.col("id")], start=-1)
    songs = materialize(
        placed.select(
            F.col("id").cast("long").alias("song_no"),
            "features",
            "norm",
            F.floor(F.col("place") / block_size).alias("block"),
            (F.col("place") % block_size).cast("int").alias("column"),
        ),
        "song-factors",
    )
    packed = F.sort_array(F.collect_list(F.struct("column", "song_no", "features")))
    blocks = (
        songs.groupBy("block")
        .agg(packed.alias("songs"))
        .select("block", F.col("songs.song_no").alias("song_no"), F.flatten("songs.features").alias("song_factors"))
    )
    heard = materialize(
        known.join(songs.select("song_no", "block", "column"), "song_no")
        .groupBy("listener", "block")
        .agg(F.collect_list("column").alias("known")),
        "known-songs",
    )
    listeners = tastes.select(F.col("id").cast("long").alias("listener"), "features", _norm().alias("length"))

    def scored(wanted: DataFrame, songs_of: DataFrame) -> DataFrame:
        """Score listeners against the blocks wanted for them."""
        one = F.struct("listener", "features", F.col("floor").cast("float").alias("floor"), F.coalesce("known", F.array().cast("array<int>")).alias("known"))
        together = (
            wanted.join(heard, ["listener", "block"], "left")
            .groupBy("block", F.floor(F.col("listener") / LISTENER_BLOCK).alias("part"))
            .agg(F.collect_list(one).alias("who"))
            .join(songs_of, "block")
            .select(
                "song_no",
                "song_factors",
                F.col("who.listener").alias("listener"),
                F.flatten("who.features").alias("listener_factors"),
                F.col("who.floor").alias("floor"),
                F.col("who.known").alias("known"),
            )
        )
        return together.mapInArrow(_score_blocks(top), BEST)

    start = listeners.withColumns({"block": F.lit(0).cast("long"), "floor": F.lit(float("-inf"))})
    # One block, so it is small; sent to every task, it lets all of them share the listeners.
    first = materialize(scored(start, F.broadcast(blocks.where("block = 0"))), "first-songs")
    floors = first.groupBy("listener").agg(F.when(F.count(F.lit(1)) >= top, F.min("rating")).alias("floor"))
    reach = songs.where("block > 0").groupBy("block").agg(F.max("norm").alias("norm"))
    later = (
        listeners.join(floors, "listener", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        .join(F.broadcast(reach), F.col("norm") * F.col("length") * SLACK >= F.col("floor"))
    )
    return first.unionByName(scored(later, blocks))


def recommend_songs(events: DataFrame, before_ms: int = LEARN_BEFORE_MS, top: int = SONGS_EACH) -> DataFrame:
    """``(user_id, rank, song, artist, score)``: the ``top`` best songs each listener has not played.

    Play counts before ``before_ms`` are factorised into tastes of listeners and
    songs (alternating least squares for implicit feedback).  Fewer songs are
    returned only when fewer are left.
    """
    spark = prepare(events.sparkSession)
    checkpoint_root(spark)
    learned = user_plays(events).where((F.col("ts") < before_ms) & F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = materialize(learned.groupBy("userId", *SONG).agg(F.count(F.lit(1)).alias("plays")), "play-counts")
    # The factorisation wants whole numbers for listeners and songs.
    listeners = materialize(sequence_key(counts.select("userId").distinct(), "listener", order=["userId"]), "listeners")
    songs = materialize(sequence_key(counts.select(*SONG).distinct(), "song_no", order=SONG), "songs")
    ratings = materialize(
        counts.join(listeners, "userId").join(songs, SONG).select("listener", "song_no", "plays"), "ratings"
    )
    if ratings.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, song string, artist string, score double")
    model = ALS(
        rank=16, maxIter=8, implicitPrefs=True, userCol="listener", itemCol="song_no", ratingCol="plays", seed=1
    ).fit(ratings)
    tastes, factors = materialize(model.userFactors, "tastes"), materialize(model.itemFactors, "factors")
    best = best_new_songs(tastes, factors, ratings.select("listener", "song_no"), top)
    by_score = Window.partitionBy("listener").orderBy(F.desc("rating"), "song_no")
    return (
        best.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= top)
        .join(listeners, "listener")
        .join(songs, "song_no")
        .select(F.col("userId").alias("user_id"), "rank", *SONG, F.col("rating").cast("double").alias("score"))
    )


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten new songs for every listener."""
    return recommend_songs(tables.load(prepare(spark), root, "log_events"))

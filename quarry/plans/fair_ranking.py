"""Fair movie ranking: mean ratings corrected for lenient and harsh raters and for few votes.

A rating is taken as the overall mean plus an offset of the user plus one of the movie. The
offsets that fit best, large ones being discouraged, solve a linear system with one unknown per
movie once the users' offsets are expressed through the movies'. Conjugate gradients solve it:
each step sends one number per movie to its raters and back. For that the ratings are packed
once into tiles, each with the links between one block of users and one of movies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.movies import latest_movie_ratings
from quarry.session import stored
from quarry.sources.files import read_parquet_table


def _block(member: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(member), F.lit(blocks)).cast("int")


def _tiles(ratings: DataFrame, blocks: int) -> DataFrame:
    """The links between users and movies, a row for each of `blocks` x `blocks` tiles.

    A tile lists its distinct users and movies and, for each link, their places in those lists.
    """
    sides = ("user", "movie")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {f"{side}_block": batch.column(f"{side}_block")[i : i + 1] for side in sides}
                links = batch.column("links")[i].values
                for side in sides:
                    members, places = np.unique(links.field(f"{side}_id").to_numpy(), return_inverse=True)
                    row |= {f"{side}s": [members.tobytes()], f"{side}_places": [places.astype(np.int32).tobytes()]}
                yield pa.RecordBatch.from_pydict(row)

    ids = [F.col(f"{side}_id").cast("long").alias(f"{side}_id") for side in sides]
    dealt = ratings.groupBy(*(_block(f"{side}_id", blocks).alias(f"{side}_block") for side in sides)).agg(F.collect_list(F.struct(*ids)).alias("links"))
    return dealt.mapInArrow(pack, "user_block int, movie_block int, users binary, user_places binary, movies binary, movie_places binary")


def _handed_on(tiles: DataFrame, values: DataFrame, source: str, target: str, blocks: int) -> DataFrame:
    """For every member of the `target` side, the sum of the `value` of all it is linked with, and the links' number.

    `values` has one row for each member of the `source` side; a null value counts as 0.
    """
    entry = F.struct(F.col(f"{source}_id").cast("long").alias("id"), F.coalesce("value", F.lit(0.0)).alias("value"))
    vectors = values.groupBy(_block(f"{source}_id", blocks).alias(f"{source}_block")).agg(F.sort_array(F.collect_list(entry)).alias("vector"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vector, *packed in zip(*batch.columns, strict=True):
                members, places, others, ends = (np.frombuffer(p.as_buffer(), t) for p, t in zip(packed, (np.int64, np.int32) * 2, strict=True))
                known, value = (vector.values.field(c).to_numpy() for c in ("id", "value"))
                sent = value[np.searchsorted(known, members)][places]
                yield pa.RecordBatch.from_pydict({f"{target}_id": others, "total": np.bincount(ends, sent), "n": np.bincount(ends)})

    joined = tiles.join(vectors, f"{source}_block").select("vector", f"{source}s", f"{source}_places", f"{target}s", f"{target}_places")
    sums = joined.mapInArrow(add, f"{target}_id long, total double, n long")
    return sums.groupBy(f"{target}_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def fair_movie_ranking(
    movies: DataFrame, ratings: DataFrame, *, penalty: float = 5.0, tolerance: float = 1e-6, tile_links: int = 200_000
) -> DataFrame:
    """Movies by adjusted rating: the overall mean plus the movie's offset, best first.

    Users' current ratings of catalogue movies count. The offsets minimise the squared errors
    plus ``penalty`` times the squared offsets. Steps go on until no offset can be further than
    ``tolerance`` from its exact value. Movies without ratings are left out. A tile has about
    ``tile_links`` ratings.
    """
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    current = stored(latest_movie_ratings(ratings).join(titles.select("movie_id"), "movie_id").select("user_id", "movie_id", "rating"), "current-ratings")
    mean, size = current.agg(F.coalesce(F.avg("rating"), F.lit(0.0)), F.count("*")).first()
    # What a user hands on to each movie they rated: their mean excess, held down by the penalty.
    raters = current.groupBy("user_id").agg(
        (1 / (F.count("*") + penalty)).alias("weight"), (F.sum(F.col("rating") - mean) / (F.count("*") + penalty)).alias("excess")
    )
    state = current.join(raters, "user_id").groupBy("movie_id").agg(
        F.count("*").alias("n"),
        (F.count("*") + penalty - F.sum("weight")).alias("scale"),
        F.sum(F.col("rating") - mean - F.col("excess")).alias("residual"),
    ).withColumns({"offset": F.lit(0.0), "direction": F.col("residual") / F.col("scale")})
    state = stored(state, "movie-offsets")
    blocks = math.ceil(math.sqrt(size / tile_links)) or 1
    tiles = stored(_tiles(current.where("user_id is not null"), blocks), "rating-tiles")

    r, q, scale = F.col("residual"), F.col("image"), F.col("scale")

    def left_over(state: DataFrame) -> tuple[float, float]:
        return tuple(state.agg(F.coalesce(F.max(F.abs(r)), F.lit(0.0)), F.coalesce(F.sum(r * r / scale), F.lit(0.0))).first())

    worst, weighted = left_over(state)
    # In every row of the system the diagonal outweighs the rest by the penalty at least, which bounds each error.
    while worst > tolerance * penalty:
        sent = _handed_on(tiles, state.select("movie_id", F.col("direction").alias("value")), "movie", "user", blocks)
        sent = sent.select("user_id", (F.col("total") / (F.col("n") + penalty)).alias("value"))
        back = _handed_on(tiles, sent, "user", "movie", blocks).select("movie_id", "total")
        image = (F.col("n") + penalty) * F.col("direction") - F.col("total")
        state = stored(state.join(back, "movie_id").withColumn("image", image).drop("total"), "movie-offsets")
        step = weighted / state.agg(F.sum(F.col("direction") * q)).first()[0]
        state = state.withColumns({"offset": F.col("offset") + step * F.col("direction"), "residual": r - step * q}).drop("image")
        before = weighted
        worst, weighted = left_over(state)
        state = state.withColumn("direction", r / scale + weighted / before * F.col("direction"))
    ranked = state.join(titles, "movie_id").select("movie_id", "title", F.col("n").alias("rating_count"), (mean + F.col("offset")).alias("adjusted_rating"))
    return ranked.orderBy(F.desc("adjusted_rating"), "movie_id")


def fair_movie_ranking_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return fair_movie_ranking(*(read_parquet_table(spark, folder, name) for name in ("movies", "movie_ratings")))

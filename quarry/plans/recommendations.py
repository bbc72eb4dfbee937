"""Movie recommendations from a factorised rating matrix.

A rating is predicted as the overall mean, plus what the movie and the user tend to add, plus
the product of their factors, which are learned from what is left. Movies meet users block by
block, most promising first, until no movie left in the block can enter a user's best; only those
travel further.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.movies import latest_movie_ratings
from quarry.session import scratch_path, stored
from quarry.sources.files import read_parquet_table

#: Users and movies of one scoring block.
_USERS, _MOVIES = 20_000, 100_000
#: Ratings that a movie's or a user's own mean must outweigh.
_PRIOR = 10


@dataclass(frozen=True)
class RatingModel:
    """Stored tables of users and movies: id, index, bias and factors."""

    users: DataFrame
    movies: DataFrame
    mean: float

    def predicted(self) -> Column:
        """The rating that joined rows of both tables stand for."""
        product = F.aggregate(F.zip_with("user_factors", "movie_factors", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        return F.lit(self.mean) + F.coalesce("movie_bias", F.lit(0.0)) + F.coalesce("user_bias", F.lit(0.0)) + F.coalesce(product, F.lit(0.0))


def _indexed(table: DataFrame, name: str) -> DataFrame:
    """The rows numbered from 0 without gaps, counted per partition rather than in one task."""
    rows = stored(table, name).withColumn("place", F.monotonically_increasing_id())
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size")).orderBy("part").collect()
    starts = np.cumsum([0, *(row["size"] for row in sizes)])
    first = F.create_map(*[F.lit(int(x)) for row, start in zip(sizes, starts, strict=False) for x in (row["part"], start)]) if sizes else F.lit(None)
    inside = F.col("place") - F.shiftleft(part, 33)
    return rows.withColumn("index", (F.element_at(first, part.cast("int")) + inside).cast("int") if sizes else F.lit(None).cast("int")).drop("place")


def fit_ratings(ratings: DataFrame, path: str, *, rank: int = 8, iterations: int = 5, regularisation: float = 0.2) -> RatingModel:
    """Learn from user_id, movie_id and rating, one row per pair, and store the model under ``path``."""
    mean = ratings.agg(F.coalesce(F.avg("rating"), F.lit(0.0))).first()[0]
    movies = ratings.groupBy("movie_id").agg((F.sum(F.col("rating") - mean) / (F.count("*") + _PRIOR)).alias("movie_bias"))
    movies = stored(_indexed(movies, "movie-bias"), "movies")
    left = ratings.join(movies, "movie_id").withColumn("left", F.col("rating") - mean - F.col("movie_bias"))
    users = left.groupBy("user_id").agg((F.sum("left") / (F.count("*") + _PRIOR)).alias("user_bias"))
    users = stored(_indexed(users, "user-bias"), "users")
    rest = left.withColumnRenamed("index", "movie").join(users.withColumnRenamed("index", "user"), "user_id")
    rest = stored(rest.select("user", "movie", (F.col("left") - F.col("user_bias")).cast("float").alias("rating")), "residuals")
    if not rest.isEmpty():
        model = ALS(userCol="user", itemCol="movie", rank=rank, maxIter=iterations, regParam=regularisation, seed=1).fit(rest)
        users = users.join(model.userFactors.select(F.col("id").alias("index"), F.col("features").alias("user_factors")), "index", "left")
        movies = movies.join(model.itemFactors.select(F.col("id").alias("index"), F.col("features").alias("movie_factors")), "index", "left")
    else:
        users, movies = (t.withColumn(f"{n}_factors", F.lit(None).cast("array<float>")) for t, n in ((users, "user"), (movies, "movie")))
    users.write.parquet(f"{path}/users")
    movies.write.parquet(f"{path}/movies")
    ratings.sparkSession.range(1).select(F.lit(mean).alias("mean")).write.parquet(f"{path}/mean")
    return load_ratings_model(ratings.sparkSession, path)


def load_ratings_model(spark: SparkSession, path: str) -> RatingModel:
    """A model stored by :func:`fit_ratings`, ready to be applied."""
    users, movies = (spark.read.parquet(f"{path}/{name}") for name in ("users", "movies"))
    return RatingModel(users, movies, spark.read.parquet(f"{path}/mean").first()[0])


def withheld_errors(ratings: DataFrame, path: str, **options: float) -> DataFrame:
    """One row: the root mean square error on a tenth of the ratings, of a model learned from
    the others and of the movies' means among the others, and how many were withheld.

    The tenth is drawn by a hash of user and movie. A movie without other ratings is
    predicted at their overall mean.
    """
    fold = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(10))
    known, withheld = ratings.where(fold != 0), ratings.where(fold == 0)
    model = fit_ratings(known, path, **options)
    means = known.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    tested = withheld.join(model.movies, "movie_id", "left").join(model.users.drop("index"), "user_id", "left").join(means, "movie_id", "left")
    errors = [F.sqrt(F.avg((F.col("rating") - p) ** 2)) for p in (model.predicted(), F.coalesce("movie_mean", F.lit(model.mean)))]
    return tested.agg(errors[0].alias("model_error"), errors[1].alias("movie_mean_error"), F.count("*").alias("withheld"))


def _best_unseen(mean: float, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function of a block's users and movies: each user's ``k`` best movies among those they never rated.

    No product of factors exceeds that of their lengths. Users of similar length share an order
    of the movies by that bound and leave it once their k-th best is above it.
    """
    def vectors(factors: pd.Series, size: int) -> np.ndarray:
        return np.array([f if f is not None else np.zeros(size) for f in factors], dtype=np.float64).reshape(len(factors), size)

    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        size = max((len(f) for f in [*users["user_factors"], *items["movie_factors"]] if f is not None), default=0)
        items = items.sort_values("movie_id")
        ids, bias, factors = items["movie_id"].to_numpy(), items["movie_bias"].to_numpy(), vectors(items["movie_factors"], size)
        lengths, tastes = np.linalg.norm(factors, axis=1), vectors(users["user_factors"], size)
        reach, out = np.linalg.norm(tastes, axis=1), []
        by_reach = np.argsort(reach)
        for start in range(0, len(users) if len(ids) else 0, 500):
            chosen = by_reach[start : start + 500]
            part, taste = users.iloc[chosen], tastes[chosen]
            rated = [np.asarray(r if r is not None else [], dtype=np.int64) for r in part["seen"]]
            owner, movie = np.repeat(np.arange(len(part)), [len(r) for r in rated]), np.concatenate(rated)
            place = np.minimum(np.searchsorted(ids, movie), len(ids) - 1)
            seen = np.sort((owner * len(ids) + place)[ids[place] == movie])
            bound = bias + reach[chosen].max() * lengths + 1e-9
            order = np.argsort(-bound, kind="stable")
            least, at, width = np.full(len(part), -np.inf), 0, 256
            user, item, value = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            while at < len(order) and len(active := np.flatnonzero(least <= bound[order[at]])):
                offered = order[at : at + width]
                scores = taste[active] @ factors[offered].T + bias[offered]
                row, column = np.nonzero(scores >= least[active, None])
                new_user, new_item = active[row], offered[column]
                code = new_user * len(ids) + new_item
                fresh = seen[np.minimum(np.searchsorted(seen, code), len(seen) - 1)] != code if len(seen) else np.ones(len(code), bool)
                user, item, value = (np.concatenate(pair) for pair in ((user, new_user[fresh]), (item, new_item[fresh]), (value, scores[row, column][fresh])))
                ranked = np.lexsort((item, -value, user))
                user, item, value = user[ranked], item[ranked], value[ranked]
                rank = np.arange(len(user)) - np.searchsorted(user, user)
                least[user[rank == k - 1]] = value[rank == k - 1]
                user, item, value = user[rank < k], item[rank < k], value[rank < k]
                at, width = at + width, min(2 * width, 4096)
            predicted = value + part["user_bias"].to_numpy()[user] + mean
            out.append(pd.DataFrame({"user_id": part["user_id"].to_numpy()[user], "movie_id": ids[item], "predicted_rating": predicted}))
        return pd.concat(out) if out else pd.DataFrame({"user_id": [], "movie_id": [], "predicted_rating": []}, dtype="int64")

    return score


def recommend(model: RatingModel, movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each rater's ``k`` movies with the highest predicted rating among those they never rated.

    Candidates are in ``movies`` and known to the model. Ties go to the smaller movie_id.
    """
    def numbered(count: int, size: int) -> int:
        return -(-max(count, 1) // size)

    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    known = stored(model.movies.join(titles, "movie_id"), "candidates")
    user_blocks, movie_blocks = numbered(model.users.count(), _USERS), numbered(known.count(), _MOVIES)

    def block(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    seen = ratings.select("user_id", "movie_id").distinct().groupBy("user_id", block("movie_id", movie_blocks).alias("movie_block"))
    seen = seen.agg(F.collect_list("movie_id").alias("seen"))
    people = model.users.select("*", block("user_id", user_blocks).alias("user_block"), F.explode(F.sequence(F.lit(0), F.lit(movie_blocks - 1))).alias("movie_block"))
    people = people.join(seen, ["user_id", "movie_block"], "left")
    offered = known.select("*", block("movie_id", movie_blocks).alias("movie_block"), F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("user_block"))
    keys = ("user_block", "movie_block")
    best = people.groupBy(*keys).cogroup(offered.drop("title").groupBy(*keys)).applyInPandas(
        _best_unseen(model.mean, k), "user_id long, movie_id long, predicted_rating double"
    )
    order = F.array_sort(F.collect_list(F.struct((-F.col("predicted_rating")).alias("below"), "movie_id")))
    ranked = best.groupBy("user_id").agg(F.slice(order, 1, k).alias("best")).select("user_id", F.posexplode("best").alias("place", "best"))
    return ranked.select(
        "user_id", (F.col("place") + 1).alias("rank"), "best.movie_id", (-F.col("best.below")).alias("predicted_rating")
    ).join(titles, "movie_id").select("user_id", "rank", "movie_id", "title", "predicted_rating")


@dataclass
class Recommendations:
    recommended: DataFrame
    errors: DataFrame
    model_path: str


def movie_recommendations_job(movies: DataFrame, ratings: DataFrame, path: str, k: int = 10) -> Recommendations:
    """Measure the method on withheld ratings, learn from all of them, and recommend.

    Under ``path`` it stores the errors and the model, which :func:`load_ratings_model` reads
    to recommend again without learning. Each user's latest rating of a movie counts.
    """
    latest = stored(latest_movie_ratings(ratings).select("user_id", "movie_id", "rating"), "latest-ratings")
    withheld_errors(latest, f"{path}/trial").write.parquet(f"{path}/errors")
    model = fit_ratings(latest, f"{path}/model")
    return Recommendations(recommend(model, movies, latest, k), latest.sparkSession.read.parquet(f"{path}/errors"), f"{path}/model")


def movie_recommendations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_parquet_table(spark, folder, name) for name in ("movies", "movie_ratings"))
    return movie_recommendations_job(*tables, scratch_path(spark, "recommendations")).recommended

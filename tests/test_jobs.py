"""Load jobs, rankings and learned models, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import compare_with_sql, data_dir
from quarry.plans import books, delivery_risk, recommendations, shop_load, team_strength
from quarry.plans.matches import prepare_matches
from quarry.session import scratch_path, scratch_table_name
from quarry.sources.files import read_csv_text, read_csv_typed, read_parquet_table, write_csv


def _exports(spark, folder, names, sep):
    paths = [scratch_path(spark, name) for name in names]
    for name, path in zip(names, paths, strict=True):
        write_csv(read_parquet_table(spark, folder, name), path, sep=sep)
    return paths


def test_line_breaks_survive_a_csv_export(spark, scratch):
    rows = [("1", 'two\nlines, "quoted"\n', ""), ("2", None, "\r\n"), ("3", "plain", None)]
    write_csv(spark.createDataFrame(rows, "isbn string, title string, author string"), scratch, sep=";")
    assert sorted(tuple(r) for r in read_csv_text(spark, scratch, ";").collect()) == rows
    typed = read_csv_typed(spark, scratch, "isbn int, title string, author string", ";")
    assert sorted(r.title or "" for r in typed.collect()) == sorted(r[1] or "" for r in rows)


def _strengths(rows):
    """Team strengths by solving the linear equations directly."""
    lost = Counter((a if w == b else b, w) for a, b, w in rows if a != b and w in (a, b))
    teams = sorted({t for pair in lost for t in pair})
    n, at = len(teams), {t: i for i, t in enumerate(teams)}
    passed = np.zeros((n, n))
    for (loser, winner), count in lost.items():
        passed[at[winner], at[loser]] = count
    for column in passed.T:
        column[:] = column / column.sum() if column.sum() else 1 / n
    return dict(zip(teams, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_team_strengths_solve_their_equations(spark, scale):
    prepared = prepare_matches(read_parquet_table(spark, data_dir(scale), "odi_matches"))
    found = team_strength.team_strength_ranking(prepared).collect()
    wanted = _strengths([(r.team_1, r.team_2, r.winner) for r in prepared.collect()])
    assert {r.team for r in found} == set(wanted)
    assert all(r.strength == pytest.approx(wanted[r.team], rel=1e-4) for r in found)
    assert sum(r.strength for r in found) == pytest.approx(1)
    assert [r.strength for r in found] == sorted((r.strength for r in found), reverse=True)


def test_small_rankings(spark):
    rows = [("A", "B", "A"), ("A", "A", "A"), ("A", "C", "tied")]
    matches = spark.createDataFrame(rows, "team_1 string, team_2 string, winner string")
    found = team_strength.team_strength_ranking(matches).collect()
    assert [(r.team, round(r.strength, 4)) for r in found] == [("A", 0.6491), ("B", 0.3509)]
    assert team_strength.team_strength_ranking(matches.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_book_ratings_load(spark, scale):
    folder = data_dir(scale)
    exports = _exports(spark, folder, ["books", "book_users", "book_ratings"], ";")
    tables = [scratch_table_name(spark, stem) for stem in ("ratings", "rejected")]
    for _ in range(2):
        loaded = books.book_ratings_load_job(spark, *exports, *tables)
        problems = compare_with_sql(loaded.ratings, folder, books.BOOK_RATINGS_LOAD_SQL)
        assert not problems, problems
        assert loaded.ratings.count() + loaded.rejected.count() == read_parquet_table(spark, folder, "book_ratings").count()
    ratings = read_parquet_table(spark, folder, "book_ratings")
    assert loaded.rejected.select(ratings.columns).exceptAll(ratings).isEmpty()


def test_repaired_isbns(spark):
    catalogue = spark.createDataFrame([("080442957X",), ("0-80442957x",), ("123x",), ("123X",), (" - ",)], "isbn string")
    users = spark.createDataFrame([(1,), (1,)], "user_id long")
    rows = [(1, " 0-8044-2957-x", 5), (1, "123x", 0), (1, "12 3X", 3), (1, "-", 1), (2, "123X", 2), (2, "?", 2)]
    found = books.match_ratings(catalogue, users, spark.createDataFrame(rows, "user_id long, isbn string, rating int")).collect()
    assert {r.isbn: (r.book, r.reason) for r in found} == {
        " 0-8044-2957-x": ("0-80442957x", None), "123x": ("123x", None), "12 3X": ("123X", None), "-": (None, "unknown_book"),
        "123X": ("123X", "unknown_user"), "?": (None, "unknown_book"),
    }


def test_shop_orders_load(spark):
    folder = data_dir("sf0.01")
    orders, customers = (read_parquet_table(spark, folder, name) for name in ("shop_orders", "shop_customers"))
    odd = orders.limit(1).withColumn("order_id", F.lit("no time")).withColumn("purchased_at", F.lit("soon"))
    odd = odd.withColumn("customer_id", F.lit(customers.first().customer_id))
    everything = orders.unionByName(odd)
    month = F.substring("purchased_at", 1, 7) == "2017-03"
    exports = {name: scratch_path(spark, name) for name in ("all", "month", "customers")}
    write_csv(everything, exports["all"])
    write_csv(everything.where(month).withColumn("order_status", F.lit(" ÉTÉ ")), exports["month"])
    write_csv(customers, exports["customers"])
    tables = [scratch_table_name(spark, stem) for stem in ("orders", "rejected")]

    def load(name):
        result = shop_load.shop_orders_load_job(spark, exports[name], exports["customers"], *tables)
        return sorted(map(tuple, result.orders.collect())), sorted(map(tuple, result.rejected.collect()), key=str)

    first, rejected = load("all")
    assert len(first) + len(rejected) == everything.count()
    assert {row[-1] for row in rejected} == {"unknown_customer", "bad_purchase_time"}
    assert load("all") == (first, rejected)
    after, rejected_after = load("month")
    assert [r for r in after if r[-1] != "2017-03"] == [r for r in first if r[-1] != "2017-03"]
    assert {r[4] for r in after if r[-1] == "2017-03"} == {"été"}
    assert len(after) == len(first) and len(rejected_after) == len(rejected)


def test_recommendations(spark):
    folder = data_dir("sf0.01")
    movies, ratings = (read_parquet_table(spark, folder, name) for name in ("movies", "movie_ratings"))
    path = scratch_path(spark, "movies")
    result = recommendations.movie_recommendations_job(movies, ratings, path)
    errors = result.errors.first()
    assert errors.withheld > 1_000 and errors.model_error <= 1.05 * errors.movie_mean_error
    found = result.recommended.toPandas().sort_values(["user_id", "rank"])
    seen = ratings.select("user_id", "movie_id").distinct().toPandas()
    assert found.merge(seen, on=["user_id", "movie_id"]).empty
    assert not found.duplicated(["user_id", "movie_id"]).any() and not found.isna().any().any()
    known = set(movies.toPandas()["movie_id"]) & set(seen["movie_id"])
    left = len(known) - seen[seen["movie_id"].isin(known)].groupby("user_id").size()
    counts = found.groupby("user_id").size().reindex(seen["user_id"].unique(), fill_value=0)
    assert (counts == left.reindex(counts.index, fill_value=len(known)).clip(upper=10)).all()
    assert (found["rank"] == found.groupby("user_id").cumcount() + 1).all()
    assert (found.groupby("user_id")["predicted_rating"].diff().fillna(0) <= 1e-12).all()
    again = recommendations.recommend(recommendations.load_ratings_model(spark, result.model_path), movies, ratings, k=1)
    assert again.count() == (counts > 0).sum()


def test_recommendations_follow_tastes(spark):
    # Made-up users who love the movies of their own half and hate the others.
    rng = np.random.default_rng(5)
    rows = [(u, m, 5.0 if u % 2 == m % 2 else 1.0) for u in range(60) for m in range(40) if rng.random() < 0.5]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(m, f"M{m}") for m in range(40)], "movie_id long, title string")
    errors = recommendations.withheld_errors(ratings, scratch_path(spark, "trial")).first()
    assert errors.model_error < 0.5 * errors.movie_mean_error
    model = recommendations.fit_ratings(ratings, scratch_path(spark, "model"))
    found = recommendations.recommend(model, movies, ratings, k=3).collect()
    assert np.mean([r.user_id % 2 == r.movie_id % 2 for r in found]) > 0.95
    empty = recommendations.fit_ratings(ratings.limit(0), scratch_path(spark, "empty"))
    assert recommendations.recommend(empty, movies, ratings.limit(0)).count() == 0


def test_best_unseen_movies_without_scoring_all():
    rng = np.random.default_rng(6)
    movies = pd.DataFrame({"movie_id": rng.permutation(3_000), "movie_bias": rng.normal(size=3_000).round(1), "movie_factors": [*rng.normal(size=(3_000, 4)).round(1)]})
    users = pd.DataFrame({"user_id": range(700), "user_bias": 0.5, "user_factors": [*(rng.normal(size=(700, 4)) * rng.random((700, 1))).round(1)]})
    users["seen"] = [rng.integers(0, 3_100, 400) if u % 3 else None for u in range(700)]
    users.at[1, "seen"] = np.arange(2, 3_000)
    found = recommendations._best_unseen(3.0, 5)(users, movies).groupby("user_id")
    movies = movies.sort_values("movie_id", ignore_index=True)
    for user in users.itertuples():
        scores = np.stack(movies["movie_factors"]) @ user.user_factors + movies["movie_bias"] + 3.5
        left = scores.drop(user.seen, errors="ignore") if user.seen is not None else scores
        want = left.sort_values(ascending=False).head(5)
        assert np.allclose(found.get_group(user.user_id)["predicted_rating"], want)
        assert set(found.get_group(user.user_id)["movie_id"]) <= set(left.index)


def test_late_delivery_risk(spark):
    folder = data_dir("sf0.1")
    orders, customers = (read_parquet_table(spark, folder, name) for name in ("shop_orders", "shop_customers"))
    path = scratch_path(spark, "risk")
    result = delivery_risk.late_delivery_risk_job(orders, customers, path)
    quality = result.quality.first()
    assert quality.delivered > 300 and quality.ranked_right >= 0.8
    assert abs(quality.mean_probability - quality.late_share) < 0.1
    newer = delivery_risk.orders_at_purchase(orders, customers).where("purchased_at >= '2018-06-01'")
    assert result.orders.count() == newer.count() == result.orders.where("late_probability between 0 and 1").distinct().count()
    # Nothing that happens after the purchase changes a score.
    changed = orders.withColumns({c: F.lit(None).cast("string") for c in ("order_status", "approved_at", "delivered_carrier_at", "delivered_customer_at")})
    again = delivery_risk.late_delivery_risk(delivery_risk.orders_at_purchase(changed, customers), PipelineModel.load(result.model_path))
    assert again.select("order_id", "late_probability").exceptAll(result.orders).isEmpty()

"""Stream stages: decoding against a plain-Python reading, restarts, replays and sinks."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from quarry.session import is_local
from quarry.sources.files import read_parquet_table

KEYS = ["rowID", "id", "title", "year", "age", "IMDb", "RottenTomatoes", "isNetflix", "isHulu", "isPrimeVideo"]
INT_KEYS = {"rowID", "id", "year", "isNetflix", "isHulu", "isPrimeVideo"}


def _expected_status(value):
    """Brute-force classification with the standard library."""
    if value is None:
        return "parse_error"

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def bad_constant(name):
        raise ValueError(name)

    try:
        obj = json.loads(value, object_pairs_hook=pairs, parse_constant=bad_constant)
    except ValueError:
        return "parse_error"
    if not isinstance(obj, dict):
        return "parse_error"
    for k in KEYS:
        v = obj.get(k)
        if v is None:
            return "decode_error"
        if k in INT_KEYS:
            if isinstance(v, bool):
                return "decode_error"
            if isinstance(v, int):
                n = v
            elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
                n = int(v)
            else:
                return "decode_error"
            if not -(2**31) <= n < 2**31:
                return "decode_error"
        elif not (isinstance(v, str) or (isinstance(v, (int, float)) and not isinstance(v, bool))):
            return "decode_error"
    return "valid"


def _show_message(partition, offset, show_id, title):
    """A message made up for the test."""
    value = json.dumps({**dict.fromkeys(KEYS, "1"), "id": str(show_id), "title": title})
    return (None, value, "shows", partition, offset, None, 0)


def test_running_averages_resume_across_files(spark, scratch):
    from quarry.plans.movies import MOVIE_RATINGS_SCHEMA
    from quarry.streaming import ratings as rating_streams

    ratings = read_parquet_table(spark, data_dir("odd"), "movie_ratings")
    parts = ratings.randomSplit([1.0, 1.0, 1.0], seed=7)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    parts[0].write.parquet(f"{src}/a")
    stream = (
        spark.readStream.schema(MOVIE_RATINGS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(src)
    )
    rating_streams.stream_movie_avg_ratings(stream, out, ckpt, fold_every=2).awaitTermination()
    parts[1].write.mode("append").parquet(f"{src}/b")
    parts[2].write.mode("append").parquet(f"{src}/c")
    for _ in range(2):  # resume, then a restart with nothing new
        rating_streams.stream_movie_avg_ratings(stream, out, ckpt, fold_every=2).awaitTermination()
    got = rating_streams.read_running_movie_averages(spark, out)
    want = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a"))
    bad = got.join(want, "movie_id", "full").where("n is null or rating_count is null or rating_count != n or abs(avg_rating - a) > 1e-9")
    assert bad.count() == 0 and got.count() == want.count()


def test_cluster_sessions_need_a_shared_folder():
    assert is_local("local") and is_local("local[8]")
    assert not is_local("local-cluster[3,2,1024]") and not is_local("yarn") and not is_local("spark://host:7077")

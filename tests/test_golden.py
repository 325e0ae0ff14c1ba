"""The five career queries on a hand-checked table of eleven lines."""

from pyspark.sql import functions as F

from courtline.operators import careers
from courtline.operators.box_lines import type_box_lines
from tests.rows import golden_box_lines


def lines(spark):
    return type_box_lines(golden_box_lines(spark))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_total_points(spark):
    got = as_dict(careers.career_totals(lines(spark)), "player_name", "pts")
    assert got == {"Bo": 65, "Ash": 48, "Cy, Jr.": 20, "Dee": 17, "Eli": None}


def test_points_for_one_name(spark):
    rows = careers.career_points_for_name(lines(spark), "Bo").collect()
    assert [(r.player_name, r.pts) for r in rows] == [("Bo", 65)]
    assert careers.career_points_for_name(lines(spark), "bo").count() == 0


def test_mean_rebounds(spark):
    got = careers.career_averages(lines(spark)).collect()
    assert [(r.player_name, r.avg) for r in got] == [
        ("Cy, Jr.", 11.0), ("Ash", 7.67), ("Bo", 6.67), ("Dee", 3.5), ("Eli", None)]


def test_mean_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("x", v) for v in [1] * 199 + [2]], "player_name string, reb int")
    # 201 / 200 = 1.005 rounds half up to 1.01
    assert careers.career_averages(df).first().avg == 1.01


def test_triple_doubles(spark):
    got = as_dict(careers.threshold_game_counts(lines(spark)), "player_name", "count")
    assert got == {"Ash": 2, "Cy, Jr.": 1}


def test_top_two_finishes(spark):
    got = as_dict(careers.top_rank_counts(lines(spark), 2), "player_name", "count")
    # In game 2 the null score of Eli holds the second distinct rank.
    assert got == {"Bo": 3, "Ash": 2, "Cy, Jr.": 1, "Dee": 1, "Eli": 1}


def test_rank_join_equals_window_rank(spark):
    from pyspark.sql import Window

    df = lines(spark)
    w = Window.partitionBy("game_id").orderBy(F.desc_nulls_last("pts"))
    expected = sorted(tuple(r) for r in df.withColumn("rank", F.dense_rank().over(w))
                      .select("game_id", "player_id", "rank").collect())
    got = sorted(tuple(r) for r in careers.rank_within_game(df).select("game_id", "player_id", "rank").collect())
    assert got == expected


def test_single_game_leaders_tie_break(spark):
    got = careers.single_game_leaders(lines(spark), "pts", 3).collect()
    assert [(r.player_name, r.pts) for r in got] == [("Ash", 30), ("Bo", 30), ("Bo", 25)]


def test_string_stat_is_refused(spark):
    import pytest

    with pytest.raises(TypeError):
        careers.career_averages(lines(spark), stat="fga")

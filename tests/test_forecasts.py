"""Forecasts, ratings and the daily load on made-up rows and on the given tables."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators.comparison import compared_by_season, unpaired_lines, without_partner
from courtline.operators.projections import projected_scoring, season_records
from courtline.operators.ratings import team_ratings
from courtline.plans.daily_load import load_game_days
from courtline.plans.forecasts import project_player_scoring
from courtline.plans.games import import_box_lines_into

BIO = "player_id int, season int, pts double, age double, player_height_inches int, player_weight int, draft_number int, draft_year int"


def test_forecasts_are_better_than_the_mean(spark, data_root):
    rows = project_player_scoring(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert len(rows) >= 50 and rows.player_id.is_unique and (rows.predicted >= 0).all()
    records = spark.read.parquet(os.path.join(data_root, "sf0.1", "box_lines.parquet"))
    mean = records.where("season < 2018").select(F.avg(F.expr("try_cast(pts as double)"))).first()[0]
    assert (rows.predicted - rows.actual).abs().mean() < 0.5 * (rows.actual - mean).abs().mean()


def test_points_of_the_target_season_change_nothing(spark):
    rng = np.random.default_rng(2)
    rows = [(p, s, int(p + rng.integers(0, 5))) for p in range(1, 30) for s in range(2000, 2004) for _ in range(3) if (p + s) % 5]
    bios = spark.createDataFrame([(p, s, float(p), 20.0 + s % 7, None, 200 + p, None, None) for p in range(5, 40)
                                  for s in range(2000, 2004)], BIO)

    def forecast(rows, bios=bios, target=2003):
        lines = spark.createDataFrame(rows, "player_id int, season int, pts int")
        return {r.player_id: r.predicted for r in projected_scoring(season_records(lines, bios), target).collect()}

    plain = forecast(rows)
    assert set(plain) == {p for p, s, _ in rows if s == 2003}
    assert forecast([(p, s, 90 - n if s == 2003 else n) for p, s, n in rows],
                    bios.withColumn("pts", F.when(F.col("season") == 2003, 0.0).otherwise(F.col("pts")))) == pytest.approx(plain)
    assert all(v >= 0 for v in forecast(rows, bios.limit(0), 2001).values())
    with pytest.raises(ValueError):
        forecast(rows, target=2000)


def test_ratings_solve_the_equations(spark):
    rng = np.random.default_rng(6)
    games = [(2000, *rng.choice(list("ABCDE"), 2, replace=False), int(rng.integers(-20, 20))) for _ in range(40)]
    games += [(2000, "X", "Y", 7), (2000, "Y", "X", 3), (2001, "A", "B", 0)]
    log = spark.createDataFrame([row for s, a, b, m in games for row in ((s, a, b, 100 + m, 100), (s, b, a, 100, 100 + m))],
                                "season int, team_abbreviation string, opponent string, pts long, opp_pts long")
    found = {(r.season, r.team_abbreviation): r for r in team_ratings(log).collect()}
    played = {}
    for s, a, b, m in games:
        played.setdefault((s, a), []).append((m, b))
        played.setdefault((s, b), []).append((-m, a))
    assert set(found) == set(played)
    for (s, team), met in played.items():
        row = found[s, team]
        assert row.games == len(met) and row.margin == pytest.approx(np.mean([m for m, _ in met]))
        assert row.rating == pytest.approx(np.mean([m + found[s, o].rating for m, o in met]), abs=1e-9)
    for group in ([(2000, t) for t in "ABCDE"], [(2000, "X"), (2000, "Y")], [(2001, "A"), (2001, "B")]):
        assert sum(found[k].rating for k in group) == pytest.approx(0, abs=1e-9)
    assert team_ratings(log.limit(0)).collect() == []


def test_day_by_day_twice_or_at_once(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    days = sorted(r.game_date for r in spark.read.parquet(f"{root}/scoreboard_days.parquet").select("game_date").distinct().collect())
    cuts = [days[0], days[len(days) // 3], days[len(days) // 2], days[-1] + dt.timedelta(days=1)]

    def lines(name, spans):
        import_box_lines_into(spark, root, f"{scratch}/{name}")
        for a, b in spans:
            load_game_days(spark, root, a, b, f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        return table.select(sorted(table.columns))

    whole = lines("whole", [(None, None)])
    parts = [(a, b - dt.timedelta(days=1)) for a, b in zip(cuts, cuts[1:])]
    for other in (lines("parts", parts), lines("twice", [(None, None)] * 2)):
        assert whole.count() == other.count() and whole.exceptAll(other).count() == 0


def test_compared_tables(spark):
    schema = "season int, name string, pts int"
    a = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (1, None, None), (2, "y", 5)], schema)
    b = spark.createDataFrame([("x", 1, 1), (None, None, 1), ("x", 2, 1), ("z", 0, 3)], "name string, pts int, season int")
    counted = unpaired_lines(a, b)
    assert sorted(map(tuple, compared_by_season(counted).collect())) == [(1, 3, 3, 1, 1), (2, 1, 0, 1, 0), (3, 0, 1, 0, 1)]
    assert sorted((r.table, r.season, r.name) for r in without_partner(counted).collect()) == [
        ("after", 1, "x"), ("after", 3, "z"), ("before", 1, "x"), ("before", 2, "y")]

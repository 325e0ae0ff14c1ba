"""Forecasts of games and similar seasons, on made-up rows and on the given tables."""

import datetime as dt
import os

import numpy as np
import pytest

from courtline.operators import similar
from courtline.operators.game_forecasts import game_records, home_win_forecasts
from courtline.plans.forecasts import forecast_games

LINES = "game_id string, team_abbreviation string, player_id int, pts int, start_position string"
LOG = ("game_id string, season int, game_date date, team_abbreviation string, home boolean, won boolean, "
       "pts long, opp_pts long")


def forecasts(spark, changed_from=None):
    """{game: row} for made-up games; scores from one day on can be changed."""
    rng, lines, log = np.random.default_rng(3), [], []
    for g in range(80):
        season, day = 2000 + g // 40, dt.date(2000 + g // 40, 11, 1 + g % 40 // 2)
        sides = {}
        for t, team in enumerate(rng.choice(list("ABCD"), 2, replace=False)):
            points = rng.integers(0, 20, 6) + (team == "A") * 9
            if changed_from and day >= changed_from:
                points = points[::-1] * (3 if t else 0)
            sides[str(team)] = int(points.sum())
            lines += [(f"{g:02}", str(team), ord(team) * 10 + i + (g == 79) * 5000, int(p), "G" if i < 5 else None)
                      for i, p in enumerate(points)]
        (a, x), (b, y) = sides.items()
        if g == 78:
            x = y
        for team, own, other, home in ((a, x, y, True), (b, y, x, g == 77)):
            log.append((f"{g:02}", season, None if g == 76 else day, team, home, None if own == other else own > other, own, other))
    records = game_records(spark.createDataFrame(lines, LINES), spark.createDataFrame(log, LOG)).cache()
    with pytest.raises(ValueError):
        home_win_forecasts(records, 2000)
    return {r.game_id: r for r in home_win_forecasts(records, 2001).collect()}


def test_a_day_changes_no_forecast_up_to_it(spark):
    plain, day = forecasts(spark), dt.date(2001, 11, 9)
    # Undated games and games with two home teams have no forecast; a game of unknown players has one.
    assert set(plain) == {f"{g:02}" for g in range(40, 80) if g not in (76, 77)}
    assert plain["78"].home_won is None and all(0 <= r.home_win_prob <= 1 for r in plain.values())
    changed = forecasts(spark, day)
    for game, row in plain.items():
        if row.game_date <= day:
            assert changed[game].home_win_prob == pytest.approx(row.home_win_prob, abs=1e-12)
    assert any(abs(changed[g].home_win_prob - r.home_win_prob) > 0.01 for g, r in plain.items())


def test_forecasts_tell_winners(spark, data_root):
    rows = forecast_games(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert len(rows) >= 200 and rows.game_id.is_unique and rows.season.nunique() == 1
    decided = rows[rows.home_won.notna()]
    assert ((decided.home_win_prob - decided.home_won.astype(float)) ** 2).mean() <= 0.21


@pytest.mark.parametrize("k", [1, 4, 500])
def test_similar_seasons_against_all_pairs(spark, monkeypatch, k):
    # Small bounds, so that there are many cells and blocks and the sample lacks most rows.
    for name, value in (("SAMPLE_ROWS", 40), ("CENTRES", 7), ("BLOCK_ROWS", 10), ("SEARCHED_AT_ONCE", 30)):
        monkeypatch.setattr(similar, name, value)
    rng = np.random.default_rng(5)
    # A third of the seasons are equal; nobody has a steal.
    lines = [(p, 2000 + s, 10, *([7] * 3 if (p + s) % 3 == 0 else map(int, rng.integers(0, 30, 3))), 0, None, 2, int(p % 4))
             for p in range(50) for s in range(4)]
    lines += [(1, None, 10, *[1] * 7), (None, 2000, 10, *[1] * 7), (90, 2000, 0, *[1] * 7), (91, 2000, 4, *[1] * 7)]
    schema = "player_id int, season int, min int, " + ", ".join(f"`{c}` int" for c in similar.RATES)
    found = similar.profiles(spark.createDataFrame(lines, schema), 5).cache()
    rates = np.array([[v or 0 for v in r[3:]] for r in lines[:200]]) / 10
    spread = rates.std(axis=0)
    rates = np.where(spread > 0, (rates - rates.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    got = {}
    for r in similar.similar_players(found, k).orderBy("player_id", "season", "rank").collect():
        got.setdefault((r.player_id, r.season), []).append(r)
    assert set(got) == {r[:2] for r in lines[:200]}
    at = {r[:2]: i for i, r in enumerate(lines[:200])}
    for key, rows in got.items():
        away = np.sqrt(((rates - rates[at[key]]) ** 2).sum(axis=1))
        others = sorted((round(float(away[i]), 9), *o) for o, i in at.items() if o[0] != key[0])[:k]
        assert [r.rank for r in rows] == list(range(1, len(others) + 1))
        assert [r.distance for r in rows] == pytest.approx([o[0] for o in others], abs=1e-8)
        assert all(r.distance == pytest.approx(away[at[r.other_player_id, r.other_season]], abs=1e-9) for r in rows)
        assert len({(r.other_player_id, r.other_season) for r in rows}) == len(rows)
        assert all(r.other_player_id != key[0] for r in rows)
    assert similar.similar_players(found.limit(0), k).collect() == []


def test_cells_of_similar_seasons_grow_in_number_not_in_size(spark, monkeypatch):
    for name, value in (("SAMPLE_ROWS", 40), ("CENTRES", 4), ("BLOCK_ROWS", 20)):
        monkeypatch.setattr(similar, name, value)
    made, search = [], similar._searches
    monkeypatch.setattr(similar, "_searches", lambda sample, centres, *rest: made.append(len(centres)) or search(sample, centres, *rest))
    rates = np.random.default_rng(1).normal(size=(1200, len(similar.RATES))).tolist()
    for n in (300, 1200):
        found = spark.createDataFrame([(p, 2000, r) for p, r in enumerate(rates[:n])], "player_id int, season int, rates array<double>")
        assert similar.similar_players(found, 2).count() == 2 * n
    assert made == [15, 60]

"""Season rates, team figures and game features against plain loops over made-up games with gaps, ties and odd games."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from courtline.operators import player_games, rates
from courtline.operators.box_lines import full_types
from courtline.operators.impact import player_impact
from courtline.plans import rates as plans
from courtline.schemas import BOX_TABLE


@pytest.fixture(scope="module")
def made_up():
    """Lines as dicts, and the day of each dated game."""
    rng, lines, days = random.Random(4), [], {}
    for g in range(40):
        teams = rng.sample(["AAA", "BBB", "CCC", "DDD"], 3 if g == 7 else 1 if g == 8 else 2)
        if g % 9:
            days[f"{g:02}"] = dt.date(2000 + g % 2, 11, 1 + g // 3)
        for player in rng.sample(range(12), 10):
            line = {c: rng.choice([None, 0, *range(1, 12)]) for c in rates.SUMMED}
            lines.append(line | {"game_id": f"{g:02}", "player_id": player, "season": 2000 + g % 2,
                                 "team_abbreviation": rng.choice([*teams, *teams, None]) if g % 5 == 0 else teams[player % len(teams)],
                                 "home_game": False})
    return lines, days


@pytest.fixture(scope="module")
def tables(spark, made_up):
    lines, days = made_up
    rows = full_types(spark.createDataFrame([tuple(
        str(r[c]) if r.get(c) is not None and BOX_TABLE[c].dataType.simpleString() == "string" else r.get(c)
        for c in BOX_TABLE.names) for r in lines], BOX_TABLE))
    boards = spark.createDataFrame([(day, [(g,)]) for g, day in days.items()],
                                   "game_date date, game_header array<struct<GAME_ID string>>")
    return rows, player_games.team_game_log(rows, boards)


def sums(lines):
    return {c: sum(r[c] or 0 for r in lines) for c in rates.SUMMED}


def two_team_games(lines):
    """{game: {team: its lines}}"""
    found = {}
    for r in lines:
        if r["team_abbreviation"]:
            found.setdefault(r["game_id"], {}).setdefault(r["team_abbreviation"], []).append(r)
    return {g: sides for g, sides in found.items() if len(sides) == 2}


def ratio(a, b):
    return a / b if b > 0 else None


def same(found, expected):
    assert set(found) == set(expected) and expected
    for key, values in expected.items():
        assert list(found[key]) == [v if v is None else pytest.approx(v) for v in values], key


def test_player_rates(made_up, tables):
    games, played = two_team_games(made_up[0]), {}
    for g, sides in games.items():
        for team, own in sides.items():
            other = next(s for t, s in sides.items() if t != team)
            for r in own:
                if (r["min"] or 0) > 0:
                    played.setdefault((r["player_id"], r["season"]), []).append((r, own, other))
    expected = {}
    for key, found in played.items():
        p, t, o = sums([r for r, *_ in found]), sums([x for _, own, _ in found for x in own]), sums([x for *_, s in found for x in s])
        place = t["min"] / 5
        expected[key] = (
            len(found), p["min"], ratio(p["pts"], 2 * (p["fga"] + 0.44 * p["fta"])),
            ratio((p["fga"] + 0.44 * p["fta"] + p["to"]) * place, p["min"] * (t["fga"] + 0.44 * t["fta"] + t["to"])),
            ratio(p["oreb"] * place, p["min"] * (t["oreb"] + o["dreb"])),
            ratio(p["dreb"] * place, p["min"] * (t["dreb"] + o["oreb"])), ratio(p["ast"], p["min"] * t["fgm"] / place - p["fgm"]))
    same({tuple(r[:2]): r[2:] for r in rates.player_season_rates(tables[0]).collect()}, expected)


def test_team_figures(made_up, tables):
    seasons = {}
    for sides in two_team_games(made_up[0]).values():
        for team, own in sides.items():
            seasons.setdefault((own[0]["season"], team), []).append((own, next(s for t, s in sides.items() if t != team)))
    expected = {}
    for key, found in seasons.items():
        t, o, n = sums([x for own, _ in found for x in own]), sums([x for _, s in found for x in s]), len(found)
        own, other = (ratio(100 * s["pts"], s["fga"] + 0.44 * s["fta"] - s["oreb"] + s["to"]) for s in (t, o))
        expected[key] = (n, own, other, own - other, ratio(2 * (t["fgm"] - t["fg3m"]), t["pts"]), ratio(3 * t["fg3m"], t["pts"]),
                         ratio(t["ftm"], t["pts"]), *[o[c] / n for c in ("pts", "reb", "ast", "to")], ratio(o["fgm"], o["fga"]),
                         *[t[c] / n for c in ("dreb", "stl", "blk")])
    same({tuple(r[:2]): r[2:] for r in rates.team_stats(tables[0]).collect()}, expected)


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_features_look_only_at_earlier_days(made_up, tables):
    days = made_up[1]
    games = {g: sides for g, sides in two_team_games(made_up[0]).items() if g in days}
    rows = [(r, next(t for t in sides if t != team)) for sides in games.values() for team, own in sides.items() for r in own]
    expected = {}
    for r, opponent in rows:
        day, season = days[r["game_id"]], r["season"]
        past = sorted((days[x["game_id"]], x["game_id"], x["pts"], x["min"]) for x, _ in rows if x["player_id"] == r["player_id"]
                      and x["season"] == season and days[x["game_id"]] < day and x["pts"] is not None)
        allowed = [sum(x["pts"] or 0 for t, own in sides.items() if t != opponent for x in own) for g, sides in games.items()
                   if opponent in sides and days[g] < day and next(iter(sides.values()))[0]["season"] == season]
        expected[r["game_id"], r["player_id"]] = (
            r["pts"], len(past), mean(p[2] for p in past), mean(p[3] for p in past), mean(p[2] for p in past[-5:]),
            (day - past[-1][0]).days if past else None, mean(allowed))
    found = rates.player_game_features(*tables).collect()
    same({tuple(r[:2]): r[7:] for r in found}, expected)


def test_impact_solves_the_least_squares(made_up, tables):
    found = {tuple(r[:2]): r[2:] for r in player_impact(*tables, weight=3.0).collect()}
    for season in (2000, 2001):
        games = [s for s in two_team_games(made_up[0]).values() if next(iter(s.values()))[0]["season"] == season]
        on_court = [[r for own in sides.values() for r in own if (r["min"] or 0) > 0] for sides in games]
        players = sorted({r["player_id"] for game in on_court for r in game})
        shares, margins = np.zeros((len(games), len(players))), []
        for i, (sides, game) in enumerate(zip(games, on_court)):
            first, second = sides
            margins.append(sums(sides[first])["pts"] - sums(sides[second])["pts"])
            for r in game:
                shares[i, players.index(r["player_id"])] = r["min"] / 48 * (1 if r["team_abbreviation"] == first else -1)
        # The weight on squared ratings is the same as one more game of margin zero for each player.
        ratings = np.linalg.lstsq(np.r_[shares, np.sqrt(3) * np.eye(len(players))], np.r_[margins, np.zeros(len(players))])[0]
        expected = {(season, p): (sum(r["player_id"] == p for g in on_court for r in g),
                                  sum(r["min"] for g in on_court for r in g if r["player_id"] == p), rating)
                    for p, rating in zip(players, ratings)}
        same({k: v for k, v in found.items() if k[0] == season}, expected)


def test_impact_of_more_players_than_a_square_matrix_could_hold(spark):
    # Game g has the players 20 g to 20 g + 19, all on court throughout, and is won by g % 7 + 1 points.
    seats = spark.range(60_000).selectExpr("string(id div 20) as game_id", "int(id) as player_id", "48 as min",
                                           "if(id % 2 = 0, 'AAA', 'BBB') as team_abbreviation")
    log = spark.range(3_000).selectExpr("string(id) as game_id", "2000 as season", "int(id % 7 + 1) as margin").selectExpr(
        "game_id", "season", "inline(array(struct('AAA' as team_abbreviation, 'BBB' as opponent, margin as pts, 0 as opp_pts), "
        "struct('BBB' as team_abbreviation, 'AAA' as opponent, 0 as pts, margin as opp_pts)))")
    found = np.array([(r.player_id, r.rating) for r in player_impact(seats, log, weight=5.0).collect()])
    players = found[:, 0].astype(int)
    assert len(set(players)) == 60_000
    expected = (players // 20 % 7 + 1) / 25 * np.where(players % 2 == 0, 1, -1)
    assert np.abs(found[:, 1] - expected).max() < 1e-6


def test_given_tables(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    players, teams, features = plans.player_season_rates(spark, root), plans.team_stats(spark, root), plans.player_game_features(
        spark, root, f"{scratch}/features")
    for table, key in ((players, ["player_id", "season"]), (teams, ["season", "team_abbreviation"]), (features, ["game_id", "player_id"])):
        assert 0 < table.count() == table.select(key).distinct().count()
    assert any(name.startswith("season=") for name in os.listdir(f"{scratch}/features"))
    assert dict(players.dtypes)["minutes"] == "bigint"


def test_no_lines(tables):
    lines, log = (t.limit(0) for t in tables)
    for empty in (rates.player_season_rates(lines), rates.team_stats(lines), rates.player_game_features(lines, log),
                  player_impact(lines, log)):
        assert empty.collect() == []


def test_features_move_a_players_season_once(tables):
    plan = rates.player_game_features(*tables)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(season" in line and "player_id" in line]
    assert len(moves) == 1


def test_rates_sum_only_what_they_use(tables):
    plan = rates.player_season_rates(*tables[:1])._jdf.queryExecution().optimizedPlan().toString()
    # The latest step is the first line that sums up.
    summed = next(line for line in plan.splitlines() if "Aggregate [player_id" in line)
    assert "oreb" in summed and "blk" not in summed and "stl" not in summed

"""Building box-score lines from game documents: rejects, the all-star rule and typing."""

from pyspark.sql import functions as F

from courtline.operators import games
from tests.rows import game_doc, game_files, player, ts

P = "box_score/2000/2001/01/{d:02d}/{g}-{m}.json"


def build(spark, rows, **kw):
    lines, rejects = games.box_scores(game_files(spark, rows), **kw)
    return lines, rejects


def test_lines_rejects_and_all_star(spark):
    rows = [
        (P.format(d=1, g="001", m="AAABBB"), ts(2), game_doc([player(1, "Ash"), player(2, "Bo", team="BBB")])),
        (P.format(d=1, g="002", m="AAABBB"), ts(2), game_doc([player(3, "Cy")], first_city="Team")),
        (P.format(d=1, g="003", m="WSTEST"), ts(2), game_doc([player(4, "Dee")])),
        (P.format(d=1, g="004", m="AAAWST"), ts(2), game_doc([player(5, "Eli")])),
        (P.format(d=2, g="005", m="AAABBB"), ts(3), game_doc([player(6, "Fay")], first_city=None)),
        (P.format(d=2, g="006", m="AAABBB"), ts(3), game_doc([])),
        (P.format(d=2, g="007", m="AAABBB"), ts(3), '{"TeamStats": [{"TEAM_CITY": "A"}], "PlayerSt'),
        (P.format(d=2, g="008", m="AAABBB"), ts(3), game_doc([player(8, "Gus")], teams=False)),
        (P.format(d=2, g="009", m="AAABBB"), ts(3), game_doc(None)),
        (P.format(d=2, g="010", m="AAABBB"), ts(3), ""),
        (P.format(d=2, g="011", m="AAABBB") + ".tmp", ts(3), game_doc([player(9, "Hal")])),
    ]
    lines, rejects = build(spark, rows)
    got = sorted((r.player_id, r.home_game) for r in lines.collect())
    assert got == [(1, True), (2, False), (5, True), (6, True)]
    reasons = {r.path.split("/")[-1]: r.reason for r in rejects.collect()}
    assert reasons == {"007-AAABBB.json": "unparsable", "008-AAABBB.json": "no_team_stats",
                       "009-AAABBB.json": "no_player_stats", "010-AAABBB.json": "unparsable"}


def test_latest_version_wins_and_copies_collapse(spark):
    path = P.format(d=1, g="001", m="AAABBB")
    rows = [(path, ts(2), game_doc([player(1, "Ash", pts=10)])),
            (path, ts(5), game_doc([player(1, "Ash", pts=12)])),
            (path, ts(5), game_doc([player(1, "Ash", pts=12)])),
            (path, ts(3), game_doc([player(1, "Ash", pts=11)]))]
    lines, _ = build(spark, rows)
    assert [r.pts for r in lines.collect()] == [12]


def test_same_game_under_two_paths_counts_twice(spark):
    doc = game_doc([player(1, "Ash")])
    rows = [(P.format(d=1, g="001", m="AAABBB"), ts(2), doc), (P.format(d=2, g="001", m="AAABBB"), ts(2), doc)]
    lines, _ = build(spark, rows)
    assert lines.count() == 2


def test_dirty_values_are_typed(spark):
    p = player("10", "Ash", pts="12", reb=7.0, ast="3.0", minutes="34.000000:12", PLUS_MINUS=-4.0,
               FGA=9, TEAM_ID=100, TEAM_ABBREVIATION=None)
    dnp = player(11, "Bo", pts=None, reb=None, ast=None, minutes="DNP", PLUS_MINUS=None, FGA=None)
    lines, _ = build(spark, [(P.format(d=1, g="001", m="AAABBB"), ts(2), game_doc([p, dnp]))])
    rows = {r.player_name: r for r in lines.collect()}
    a = rows["Ash"]
    assert (a.player_id, a.pts, a.reb, a.ast, a.min, a.plus_minus, a.fga, a.team_id, a.home_game, a.season) == \
        (10, 12, 7, 3, "34", "-4.0", "9", "100", False, 2000)
    b = rows["Bo"]
    assert (b.pts, b.min, b.plus_minus, b.fga) == (None, None, None, None)


def test_season_range(spark):
    rows = [("box_score/1995/1996/01/01/001-AAABBB.json", ts(2), game_doc([player(1, "Ash")])),
            ("box_score/2000/2001/01/01/002-AAABBB.json", ts(2), game_doc([player(2, "Bo")]))]
    lines, _ = build(spark, rows, first=1996, last=2018)
    assert [r.season for r in lines.collect()] == [2000]


def test_all_star_report(spark):
    rows = [
        (P.format(d=1, g="002", m="AAABBB"), ts(2), game_doc([player(3, "Cy")], first_city="Team")),
        (P.format(d=1, g="003", m="WSTEST"), ts(2), game_doc(None)),
        (P.format(d=1, g="004", m="AAABBB"), ts(2), game_doc([player(3, "Cy")])),
    ]
    classified = games.classify_games(games.decode_games(games.current_game_documents(game_files(spark, rows))))
    got = {r.path.split("/")[-1]: r.rule for r in games.all_star_games(classified).collect()}
    assert got == {"002-AAABBB.json": "city", "003-WSTEST.json": "code"}
    assert games.player_lines(classified).where(F.col("player_id") == 3).count() == 1

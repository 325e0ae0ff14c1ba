"""Clean player lines, the team log, corrections and checks on made-up games, with expected rows worked out by hand."""

import datetime as dt
import re

from pyspark.sql import functions as F

from courtline.operators import bios, corrections, games, player_games, quality
from courtline.operators.box_lines import full_types, type_box_lines
from courtline.plans.games import newest_lines, player_games as clean_table
from courtline.schemas import BOX_NAMES, BOX_TABLE, BOX_TEXT
from courtline.streaming.game_ingest import GameIngest
from tests.rows import game_doc, game_files, player, ts

KEY = "box_score/2000/2001/01/{d:02d}/{g}-AAABBB.json"


def lines(spark, rows):
    """Typed lines from dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in BOX_TABLE.names) for r in rows], BOX_TABLE)


def test_archive_lines_win_and_copies_fill_gaps(spark):
    archive = lines(spark, [dict(game_id="1", player_id=1, pts=5, season=2000, team_abbreviation="AAA", home_game=True)])
    legacy = lines(spark, [
        dict(game_id="1", player_id=1, pts=99, season=2000),
        dict(game_id="2", player_id=1, pts=7, player_name=" Bo ", fga="9.0", season=2000, home_game=False),
        dict(game_id="2", player_id=1, reb=3, player_name="Al", season=2000),
        dict(game_id="2", player_id=2, pts=7, season=2000),
        dict(game_id="2", player_id=2, pts=8, season=2000),
        dict(game_id="3", player_id=1, season=2000, team_abbreviation="WST"),
        dict(game_id="3", player_id=2, season=2000, team_abbreviation="AAA"),
        dict(player_id=4, pts=1, season=2000),
    ])
    clean, quarantined = player_games.merged_lines(player_games.candidate_lines(archive, legacy))
    found = {(r.game_id, r.player_id): (r.pts, r.reb, r.fga, r.player_name, r.home_game) for r in clean.collect()}
    assert found == {("1", 1): (5, None, None, None, True), ("2", 1): (7, 3, 9, "Al", None)}
    assert sorted((r.reason, r.player_id, r.pts) for r in quarantined.collect()) == [
        ("conflicting_values", 2, 7), ("conflicting_values", 2, 8), ("missing_key", 4, 1)]


def test_team_log_looks_only_at_earlier_days(spark):
    def game(game_id, a, b):
        return [dict(game_id=game_id, player_id=1, pts=a, season=2000, team_abbreviation="AAA", home_game=True),
                dict(game_id=game_id, player_id=2, pts=b, season=2000, team_abbreviation="BBB", home_game=False)]
    table = lines(spark, game("1", 9, 5) + game("2", 4, 4) + game("3", 1, 2) + game("4", 8, 1) + game("5", 3, 1)[:1])
    boards = spark.createDataFrame(
        [(dt.date(2000, 11, 1), [("1",)]), (dt.date(2000, 11, 4), [("2",), ("3",)]), (dt.date(2000, 11, 3), [("2",)]),
         (dt.date(2000, 11, 9), None)], "game_date date, game_header array<struct<GAME_ID string>>")
    log = player_games.team_game_log(table, boards).where("team_abbreviation = 'AAA'").collect()
    assert {r.game_id: (r.game_date and r.game_date.day, r.opponent, r.home, r.pts, r.opp_pts, r.won, r.rest_days,
                        r.wins_before, r.losses_before) for r in log} == {
        "1": (1, "BBB", True, 9, 5, True, None, 0, 0), "2": (4, "BBB", True, 4, 4, None, 3, 1, 0),
        "3": (4, "BBB", True, 1, 2, False, 3, 1, 0), "4": (None, "BBB", True, 8, 1, True, None, None, None)}


def test_corrections_between_usable_versions(spark):
    key = KEY.format(d=1, g="001")
    rows = [(key, ts(1), game_doc([player(1, "Ash", pts=10), player(2, "Bo", pts=4)])),
            (key, ts(2), '{"TeamStats": ['),
            (key, ts(3), game_doc([player(2, "Bo", pts="4.0"), player(1, "Ash", pts=12)])),
            (key, ts(3), game_doc([player(2, "Bo", pts="4.0"), player(1, "Ash", pts=12)])),
            (key, ts(4), game_doc([player(1, "Ash", pts=12)])),
            (KEY.format(d=1, g="002"), ts(1), game_doc([player(1, "Ash")]))]
    found = corrections.document_corrections(game_files(spark, rows)).collect()
    changed = {(r.stored_at.day, r.previous_stored_at.day, r.player_id, r.stat): (r.old_value, r.new_value) for r in found}
    assert changed.pop((3, 1, 1, "pts")) == (10, 12)
    assert changed[(4, 3, 2, "pts")] == (4, None) and {k[:3] for k in changed} == {(4, 3, 2)}
    assert len(changed) == 14 and len(found) == 15


def test_contradicting_figures(spark):
    rows = [dict(game_id="1", player_id=1, pts=9, fgm=3, fg3m=1, ftm=2), dict(game_id="1", player_id=2, pts=8, fgm=3, fg3m=1, ftm=2),
            dict(game_id="1", player_id=3, reb=5, oreb=2), dict(game_id="1", player_id=4, fgm=2, fg3m=3, fg3a=2)]
    table = lines(spark, rows).withColumn("fga", F.lit(1))
    found = {(r.player_id, r.rule, r.found, r.expected) for r in quality.box_arithmetic_check(table).collect()}
    assert found == {(2, "points", 8, 9), (1, "field_goals", 3, 1), (2, "field_goals", 3, 1), (4, "field_goals", 2, 1),
                     (4, "threes", 3, 2), (4, "threes_made", 3, 2), (4, "threes_tried", 2, 1)}


def test_bios_beside_totals(spark):
    listed = bios.bio_table(bios.bio_entries(bios.decode_bios(spark.createDataFrame(
        [(1, 2000, ts(1), '{"LeagueDashPlayerBioStats": [{"PLAYER_ID": 1, "PTS": 4.5}, {"PLAYER_ID": 2}]}')],
        "listing long, season int, stored_at timestamp_ntz, body string"))))
    totals = spark.createDataFrame([(1, 2000, 3), (3, 2000, 4)], "player_id int, season int, games long")
    found = {(r.player_id, r.in_bio, r.in_box, r.box_games) for r in bios.beside_totals(listed, totals).collect()}
    assert found == {(1, True, True, 3), (2, True, False, None), (3, False, True, 4)}


def test_each_body_is_parsed_once(spark):
    files = game_files(spark, [(KEY.format(d=1, g="001"), ts(1), game_doc([player(1, "Ash")]))])
    counts = quality.season_row_counts(games.box_scores(files)[0])
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [tuple(r) for r in counts.collect()] == [(2000, 1, 1, 1, 0)]


def test_stream_keeps_rejects_and_lines_without_a_season(spark, scratch):
    ingest = GameIngest(f"{scratch}/ingest")
    ingest.process_batch(game_files(spark, [
        (KEY.format(d=1, g="001"), ts(1), game_doc([player(1, "Ash")])), (KEY.format(d=1, g="002"), ts(1), "{"),
        ("box_score/unknown/2001/01/01/003-AAABBB.json", ts(1), game_doc([player(3, "Cy")]))]), 0)
    ingest.process_batch(game_files(spark, [
        ("box_score/unknown/2001/01/01/003-AAABBB.json", ts(2), game_doc([player(4, "Dee")]))]), 1)
    assert {(r.player_id, r.season) for r in ingest.table(spark).collect()} == {(1, 2000), (4, None)}
    rejects = spark.read.parquet(ingest.rejects_path).collect()
    assert [(r.path, r.reason, r.season) for r in rejects] == [(KEY.format(d=1, g="002"), "unparsable", 2000)]


def test_lines_are_moved_once_to_be_judged(spark, scratch):
    rows = [dict(game_id="1", player_id=1, pts=5, season=2000), dict(game_id="1", player_id=1, pts=6, season=2000), dict(player_id=2)]
    for name in ("archive", "legacy"):
        lines(spark, rows).write.parquet(f"{scratch}/{name}")
    archive, legacy = (spark.read.parquet(f"{scratch}/{name}") for name in ("archive", "legacy"))
    judged = player_games.judged_lines(player_games.candidate_lines(archive, legacy))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    assert sorted((r.reason, r.pts or 0) for r in judged.collect()) == [
        ("conflicting_values", 5), ("conflicting_values", 6), ("missing_key", 0), ("missing_key", 0)]


def test_documents_are_decoded_where_they_are_read(spark, scratch):
    # Made-up documents: a damaged newer version, a copy, an older version and a game under two paths.
    key = KEY.format(d=1, g="{}")
    ann = game_doc([player(1, "Ann"), player(2, "Bo")])
    rows = [(key.format("001"), ts(1), ann), (key.format("001"), ts(2), "{"),
            (key.format("002"), ts(1), ann), (key.format("002"), ts(2), game_doc([player(3, "Cy")])),
            (key.format("002"), ts(2), game_doc([player(3, "Cy")])),
            (key.format("003"), ts(2), game_doc([player(4, "Dee")])), (KEY.format(d=2, g="003"), ts(1), ann),
            (key.format("004"), ts(1), ann), (key.format("004") + ".tmp", ts(3), ann),
            (key.format("005"), ts(1), ann), (KEY.format(d=2, g="005"), ts(2), game_doc([]))]
    game_files(spark, rows).write.parquet(f"{scratch}/game_files.parquet")
    assert sorted((r.path[-17:-12], r.stored_at.day, r.player_id) for r in newest_lines(spark, scratch).collect()) == [
        ("1/002", 2, 3), ("1/003", 2, 4), ("1/004", 1, 1), ("1/004", 1, 2)]
    decoded = games.document_lines(games.classify_games(games.decode_games(spark.read.parquet(f"{scratch}/game_files.parquet"))))
    assert "Exchange" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_only_lines_with_copies_are_compared(spark, scratch):
    def line(**values):
        return tuple(values.get(c, "") for c in BOX_NAMES) + (2000,)

    game_files(spark, [(KEY.format(d=1, g="001"), ts(1), game_doc([player(1, "Ann", game_id="001", pts=5)]))]).write.parquet(
        f"{scratch}/game_files.parquet")
    rows = [line(game_id="001", player_id="2", pts="9"), line(game_id="002", player_id="1", pts="7"),
            line(game_id="002", player_id="2", pts="7"), line(game_id="002", player_id="2", reb="3"),
            line(game_id="002", player_id="3", pts="7"), line(game_id="002", player_id="3", pts="8"), line(game_id="002")]
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in BOX_NAMES) + ", season int").write.parquet(
        f"{scratch}/box_lines.parquet")
    clean = clean_table(spark, scratch, f"{scratch}/out")
    assert sorted((r.game_id, r.player_id, r.pts, r.reb) for r in clean.collect()) == [
        ("001", 1, 5, 5), ("002", 1, 7, None), ("002", 2, 7, 3)]
    assert sorted((r.reason, r.pts or 0) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == [
        ("conflicting_values", 7), ("conflicting_values", 8), ("missing_key", 0)]
    counted = player_games.counted_lines(full_types(lines(spark, [dict(game_id="1", player_id=1), dict(game_id="1"), dict(player_id=1)])))
    assert sorted(r.alone for r in counted.collect()) == [False, False, True]


def test_typing_compiles_to_small_methods(spark, scratch, capsys):
    spark.createDataFrame([], BOX_TEXT).write.parquet(f"{scratch}/text")
    full_types(type_box_lines(spark.read.parquet(f"{scratch}/text"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves methods beyond 8,000 bytes to its interpreter.
    assert sizes and max(sizes) < 8000

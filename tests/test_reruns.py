"""Jobs that run again over their own earlier output, on made-up documents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.operators.games import classify_games, decode_games, one_document_per_game, player_lines
from courtline.operators.seasons import team_season_totals
from courtline.schemas import BOX_NAMES
from courtline.sources import archive
from courtline.sources.archive import archive_payloads, publish_dataset, read_archive
from courtline.sources.csv import read_box_csv, write_box_csv
from tests.rows import game_doc, game_files, golden_box_lines, player, ts
from courtline.operators.box_lines import type_box_lines


@pytest.mark.parametrize("line_break", ["\n", "\r", "\r\n"])
def test_csv_keeps_every_record_with_a_line_break_in_the_first(spark, scratch, line_break):
    lines = type_box_lines(golden_box_lines(spark)).where("game_id = '1'")
    lines = lines.withColumn("player_name", F.concat(F.lit(f"A{line_break}"), "player_name"))
    write_box_csv(lines, f"{scratch}/csv")
    names = lambda df: sorted((r.player_id, r.player_name) for r in df.select(*BOX_NAMES).collect())
    assert names(read_box_csv(spark, f"{scratch}/csv")) == names(lines)


def test_the_archive_keeps_microseconds_and_keys_without_a_season(spark, scratch):
    newer, older = dt.datetime(2000, 1, 1, 0, 0, 0, 900), dt.datetime(2000, 1, 1, 0, 0, 0, 400)
    archive_payloads(game_files(spark, [("a/2000/x", newer, "new"), ("lone", newer, "kept")]), f"{scratch}/a")
    archive_payloads(game_files(spark, [("a/2000/x", older, "old"), ("other", older, "more")]), f"{scratch}/a")
    assert {(r.key, r.payload) for r in read_archive(spark, f"{scratch}/a").collect()} == {
        ("a/2000/x", "new"), ("lone", "kept"), ("other", "more")}


def test_a_new_archive_is_written_once(spark, scratch, monkeypatch):
    staged, new_work_dir = [], archive.new_work_dir
    monkeypatch.setattr(archive, "new_work_dir", lambda spark, label: staged.append(label) or new_work_dir(spark, label))
    at = dt.datetime(2000, 1, 1, 0, 0, 0, 400)
    rows = [("a/2000/x", at, "old"), ("a/2000/x", ts(2), 'new "é"\n\u2028'), ("a/2000/x", ts(2), 'new "é"\n\u2028'), ("a//y", at, ""),
            ("a/20 0=%/z", at, None), (None, at, "lost"), ("lone", None, "kept")]
    expected = {("a/2000/x", 'new "é"\n\u2028', ts(2), "2000"), ("a//y", "", at, None), ("a/20 0=%/z", None, at, "20 0=%"),
                (None, "lost", at, None), ("lone", "kept", None, None)}
    for path, runs in (("a", [rows]), ("b", [[], rows, rows[:2]])):
        for run in runs:
            archive_payloads(game_files(spark, run), f"{scratch}/{path}")
        found = read_archive(spark, f"{scratch}/{path}").select("key", "payload", "stored_at", "season").collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert len(staged) == 2


def test_publishing_refuses_a_target_with_other_seasons(spark, scratch):
    for name, seasons in (("source", [2000]), ("target", [2000, 2001])):
        rows = spark.createDataFrame([(1, s) for s in seasons], "pts int, season int")
        rows.write.partitionBy("season").parquet(f"{scratch}/{name}")
    with pytest.raises(ValueError, match="2001"):
        publish_dataset(spark, f"{scratch}/source", f"{scratch}/target", replace=True)


def test_a_game_stored_under_two_paths_counts_once_for_its_team(spark):
    first = game_doc([player(1, "Ash", pts=10), player(2, "Bo", pts=20)])
    second = game_doc([player(1, "Ash", pts=12), player(2, "Bo", pts=20)])
    other = game_doc([player(1, "Ash", pts=8, game_id="0020000002")])
    files = game_files(spark, [("box_score/2000/2000/11/01/0020000001-AAABBB.json", ts(1), first),
                               ("box_score/2000/2000/11/02/0020000001-AAABBB.json", ts(2), second),
                               ("box_score/2000/2000/11/03/0020000002-AAABBB.json", ts(3), other)])
    row, = team_season_totals(player_lines(one_document_per_game(classify_games(decode_games(files))))).collect()
    assert (row.games, row.pts, row.ppg) == (2, 40, 20.0)

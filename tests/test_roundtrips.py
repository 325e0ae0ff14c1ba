"""Writers and readers: CSV round trips, season replacement, the archive and payload encoding."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from courtline.operators import bios, games
from courtline.operators.box_lines import type_box_lines
from courtline.sources import (archive_payloads, publish_dataset, read_archive, read_bio_csv,
                               read_box_csv, read_seasons, write_bio_csv, write_box_csv, write_seasons)
from courtline.sources.archive import compare_copy
from courtline.functions.payloads import encode_payload
from courtline.schemas import BOX_NAMES, BOX_TEXT
from courtline.workspace import checkpoint_root
from tests.rows import game_doc, game_files, golden_box_lines, player, ts


def sorted_rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_box_csv_round_trip_keeps_awkward_names(spark, scratch):
    text = golden_box_lines(spark).unionByName(spark.createDataFrame(
        [tuple(['7', '', '1'] + [''] * 13 + ['Quo "Q" Te', '', 'AAA', '', '', '9', 'false']) + (2001,),
         tuple(['8', '', '2'] + [''] * 13 + [' Lead, Blank', '', '', '', '', '9', 'true']) + (2001,)],
        BOX_TEXT.simpleString()[7:-1].replace(":", " ") + ", season int"))
    table = type_box_lines(text)
    write_box_csv(table, f"{scratch}/csv")
    back = read_box_csv(spark, f"{scratch}/csv")
    cols = BOX_NAMES + ["season"]
    assert sorted_rows(back, cols) == sorted_rows(table, cols)
    assert [d for d in sorted(os.listdir(f"{scratch}/csv")) if d.startswith("season=")] == \
        ["season=2000", "season=2001"]


def test_box_csv_rewrite_replaces_only_its_seasons(spark, scratch):
    table = type_box_lines(golden_box_lines(spark))
    other = table.withColumn("season", F.lit(2001))
    write_box_csv(table.unionByName(other), f"{scratch}/csv")
    write_box_csv(table.where(F.col("player_name") == "Ash"), f"{scratch}/csv")
    back = read_box_csv(spark, f"{scratch}/csv")
    assert back.where("season = 2000").count() == 3
    assert back.where("season = 2001").count() == 11


def test_bio_csv_round_trip(spark, scratch):
    body = json.dumps({"LeagueDashPlayerBioStats": [
        {"PLAYER_ID": 9, "PLAYER_NAME": "Ash", "COLLEGE": "State, North", "PTS": "12.34567", "AGE": 20},
        {"PLAYER_ID": "10", "PLAYER_NAME": "", "COLLEGE": None, "PTS": 1.0e-4, "DRAFT_YEAR": "Undrafted"},
        {"PLAYER_ID": None, "PLAYER_NAME": "Cy", "COLLEGE": "Tech"}]})
    docs = spark.createDataFrame([(2000, 1, ts(1), body)], "season int, listing bigint, stored_at timestamp_ntz, body string")
    table = bios.bio_table(bios.bio_entries(bios.decode_bios(docs)))
    write_bio_csv(table, f"{scratch}/bio")
    back = read_bio_csv(spark, f"{scratch}/bio")
    expected = table.withColumn("player_name", F.when(F.col("player_name") != "", F.col("player_name")))
    cols = list(table.columns)
    assert sorted_rows(back, cols) == sorted_rows(expected, cols)
    lines = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{scratch}/bio/season=2000")
                      for f in fs if f.endswith(".csv"))).read().splitlines()
    assert lines[0].startswith("9,Ash,") and '"State, North"' in lines[0] and lines[0].endswith(",2000")
    assert lines[-1].startswith(",Cy,")


def test_replace_seasons_clears_empty_and_keeps_others(spark, scratch):
    table = type_box_lines(golden_box_lines(spark))
    path = f"{scratch}/box"
    write_seasons(table.unionByName(table.withColumn("season", F.lit(2001))), path, mode="error")
    with pytest.raises(FileExistsError):
        write_seasons(table, path, mode="error")
    new = table.where(F.col("player_name") == "Bo").withColumn("season", F.lit(2002))
    for _ in range(2):
        write_seasons(new, path, mode="replace", seasons=[2000, 2002])
        got = read_seasons(spark, path).groupBy("season").count().collect()
        assert sorted(tuple(r) for r in got) == [(2001, 11), (2002, 3)]


def test_archive_keeps_latest_and_reruns_cleanly(spark, scratch):
    path = f"{scratch}/archive"
    k1, k2 = "box_score/2000/2001/01/01/001-AAABBB.json", "box_score/2001/2002/01/01/002-AAABBB.json"
    first = game_files(spark, [(k1, ts(2), "old"), (k2, ts(2), "only")])
    archive_payloads(first, path)
    archive_payloads(first, path)
    archive_payloads(game_files(spark, [(k1, ts(3), "new"), (k1, ts(1), "older")]), path)
    got = sorted(tuple(r) for r in read_archive(spark, path).select("key", "payload", "season").collect())
    assert got == [(k1, "new", "2000"), (k2, "only", "2001")]


def test_encoded_payload_decodes_to_same_lists(spark):
    p = player(1, "Ash", pts=None, minutes=None)
    rows = [("box_score/2000/2001/01/01/001-AAABBB.json", ts(2), game_doc([p, player(2, "Bo")]))]
    decoded = games.decode_games(games.current_game_documents(game_files(spark, rows)))
    d = F.col("doc")
    enc = decoded.select("doc", encode_payload(d["TeamStats"].alias("TeamStats"),
                                               d["PlayerStats"].alias("PlayerStats")).alias("payload"))
    row = enc.first()
    payload = json.loads(row.payload)
    assert payload["PlayerStats"][0]["PTS"] is None and "MIN" in payload["PlayerStats"][0]
    again = enc.select(games.decode_game_document("payload").alias("again")).first().again
    assert again.TeamStats == row.doc.TeamStats and again.PlayerStats == row.doc.PlayerStats


def test_publish_copies_rows_per_season(spark, scratch):
    table = type_box_lines(golden_box_lines(spark))
    table.unionByName(table.withColumn("season", F.lit(2001))).write.partitionBy("season").parquet(f"{scratch}/src")
    got = sorted(tuple(r) for r in publish_dataset(spark, f"{scratch}/src", f"{scratch}/dst").collect())
    assert got == [(2000, 11, 11), (2001, 11, 11)]
    assert [d for d in sorted(os.listdir(f"{scratch}/dst")) if d.startswith("season=")] == \
        ["season=2000", "season=2001"]


def test_a_copy_with_equal_counts_and_other_content_is_an_error(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "name string, pts int, reb int, season int")

    rows = [("A", 1, None, 2000), ("A", 1, None, 2000), ("B", 2, 3, 2000), ("C", 4, 5, 2001), (None, None, None, None)]
    source = table(*rows)
    assert {tuple(r) for r in compare_copy(source, table(*rows[::-1]).repartition(3)).collect()} == \
        {(2000, 3, 3), (2001, 1, 1), (None, 1, 1)}
    assert compare_copy(table(*rows).limit(0), source.limit(0)).collect() == []
    # A changed value, a value in another column, another row repeated, a lost row.
    for at, row in ((2, ("B", 2, 4, 2000)), (0, ("A", None, 1, 2000)), (0, rows[2]), (2, rows[3])):
        with pytest.raises(ValueError, match="2000"):
            compare_copy(source, table(*rows[:at], row, *rows[at + 1:]))


def test_append_adds_rows_to_existing_seasons(spark, scratch):
    table = type_box_lines(golden_box_lines(spark))
    path = f"{scratch}/box"
    assert write_seasons(table, path, mode="append") == [2000]
    write_seasons(table.where(F.col("player_name") == "Ash"), path, mode="append")
    assert read_seasons(spark, path, [2000]).count() == 14
    assert read_seasons(spark, path, [1999]).count() == 0


def test_a_new_table_is_written_once(spark, scratch):
    def staged():
        return glob.glob(f"{checkpoint_root(spark)}/courtline/stage-*")

    table, before = type_box_lines(golden_box_lines(spark)), staged()
    assert write_seasons(table, f"{scratch}/new", mode="replace", seasons=[1999, 2000], cluster=["game_id"]) == [2000]
    assert staged() == before and read_seasons(spark, f"{scratch}/new").count() == 11
    assert write_seasons(table.limit(0), f"{scratch}/none", mode="replace", seasons=[1999, 2000]) == []
    assert spark.read.parquet(f"{scratch}/none").count() == 0

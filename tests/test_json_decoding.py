"""Number text and damaged documents; every body is made up for the test."""

import json

from pyspark.sql import functions as F

from courtline.operators.bios import bio_entries, decode_bios
from courtline.operators.games import box_scores, classify_games, decode_games, game_rejects
from courtline.functions.payloads import encode_payload
from tests.rows import game_doc, game_files, player, ts

PATH = "box_score/2000/2000/11/02/00200000{:02}-AAABBB.json"


def files(spark, bodies):
    return game_files(spark, [(PATH.format(i), ts(1), b) for i, b in enumerate(bodies)])


def test_numbers_keep_their_text(spark):
    body = game_doc([player(1, 'Ann "12, 3" \\ 4.50')])
    for plain, written in (('"FGA": 9', '"FGA": 9.50'), ('"PLUS_MINUS": -4.0', '"PLUS_MINUS":-4.10'),
                           ('"TEAM_ID": 100', '"TEAM_ID": 1E2'), ('"PTS": 10', '"PTS": 1.2E1'), ('"REB": 5', '"REB": 5.9')):
        assert plain in body
        body = body.replace(plain, written)
    lines, _ = box_scores(files(spark, [body]))
    row = lines.first()
    assert (row.fga, row.plus_minus, row.team_id, row.pts, row.reb) == ("9.50", "-4.10", "1E2", 12, 5)
    assert row.player_name == 'Ann "12, 3" \\ 4.50'
    doc = F.col("doc")
    payload = decode_games(files(spark, [body])).select(encode_payload(doc["PlayerStats"].alias("PlayerStats"))).first()[0]
    assert json.loads(payload)["PlayerStats"][0]["FGA"] == "9.50"


def test_each_number_keeps_its_text(spark):
    numbers = ["0", "-0", "7", "-7", "12345678901234567890123", "0.0", "-0.0", "0.5", "0.50", "0.125", "0.1250", "0.001", "0.0001",
               "100.0", "100.00", "1234567.5", "12345678.5", "0.12345678901234567890", "1e3", "1E-3", "2.50e1"]
    rows = files(spark, [f'{{"PlayerStats": [{{"FGA" :\t{n}, "FGM": {n}}}]}}' for n in numbers])
    found = decode_games(rows).select("path", F.col("doc.PlayerStats")[0].alias("p")).orderBy("path").collect()
    assert [(r.p.FGA, r.p.FGM) for r in found] == [(n, n) for n in numbers]


def test_only_one_whole_object_is_a_document(spark):
    good = game_doc([player(1, "Ann")])
    bad = [good + " x", good + good, good + "," + good, good + " ]", good + "}", good[:-1], "", "[]", "null", f"[{good}]",
           good.replace('"', "'"), good.replace("100", "0100"), good + ',{"_parsed_to_end":"yes"}']
    found = classify_games(decode_games(files(spark, [good, f"\n {good}\n", *bad])))
    assert sorted(r.path for r in game_rejects(found).where("reason = 'unparsable'").collect()) == [
        PATH.format(i) for i in range(2, 2 + len(bad))]


def test_bio_listings(spark):
    body = '{"LeagueDashPlayerBioStats": [{"PLAYER_ID": 7, "USG_PCT": 9.6e-02, "TEAM_ID": 10.0, "GP": 1e1}]}'
    rows = [(i, 2000, ts(1), b) for i, b in enumerate([body, body + "]", body + body])]
    decoded = decode_bios(spark.createDataFrame(rows, "listing long, season int, stored_at timestamp_ntz, body string"))
    assert sorted((r.listing, r.reason) for r in decoded.where("reason is not null").collect()) == [(1, "unparsable"), (2, "unparsable")]
    entry = bio_entries(decoded).first()
    assert (entry.player_id, str(entry.usg_pct), entry.team_id, entry.games_played) == (7, "0.09600", "10.0", 10)

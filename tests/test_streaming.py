"""Streaming jobs over several runs equal the batch build over all input."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.operators import bios, games
from courtline.streaming.bio_ingest import BioIngest
from courtline.streaming.career_totals import CareerTotalsStream
from courtline.streaming.game_ingest import GameIngest
from courtline.streaming.games_per_day import GamesPerDayStream
from tests.rows import game_doc, game_files, player, ts

P = "box_score/2000/2001/01/{d:02d}/{g}-AAABBB.json"

# Arrival runs: a refetch with a corrected score arrives in a later run, an older
# version arrives after the newer one, an exact repeat and a bad later copy.
RUNS = [
    [(P.format(d=1, g="001"), ts(2), game_doc([player(1, "Ash", pts=10), player(2, "Bo", pts=5)])),
     (P.format(d=1, g="002"), ts(2), game_doc([player(1, "Ash", pts=7)]))],
    [(P.format(d=1, g="001"), ts(4), game_doc([player(1, "Ash", pts=12), player(2, "Bo", pts=5)])),
     (P.format(d=1, g="002"), ts(2), game_doc([player(1, "Ash", pts=7)])),
     (P.format(d=3, g="003"), ts(9), game_doc([player(3, "Cy", pts=None)]))],
    [(P.format(d=1, g="001"), ts(3), game_doc([player(1, "Ash", pts=99)])),
     (P.format(d=3, g="003"), ts(10), '{"TeamStats": [')],
]


def land(spark, folder, run):
    game_files(spark, RUNS[run]).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    schema = "path string, stored_at timestamp_ntz, body string"
    return spark.readStream.schema(schema).parquet(folder)


def batch_lines(spark):
    allrows = [r for run in RUNS for r in run]
    lines, rejects = games.box_scores(game_files(spark, allrows))
    return lines, rejects


def test_game_ingest_over_runs_equals_batch(spark, scratch):
    folder, ingest = f"{scratch}/landing", GameIngest(f"{scratch}/ingest")
    for run in range(len(RUNS)):
        land(spark, folder, run)
        ingest.run(stream(spark, folder))
    got = sorted(tuple(r) for r in ingest.table(spark).select("game_id", "player_id", "pts", "season").collect())
    lines, rejects = batch_lines(spark)
    want = sorted(tuple(r) for r in lines.select("game_id", "player_id", "pts", "season").collect())
    assert got == want
    assert sorted(r.path for r in ingest.rejects(spark).collect()) == sorted(r.path for r in rejects.collect())


def test_game_ingest_restart_takes_nothing_twice(spark, scratch):
    folder, ingest = f"{scratch}/landing", GameIngest(f"{scratch}/ingest")
    land(spark, folder, 0)
    ingest.run(stream(spark, folder))
    ingest.run(stream(spark, folder))
    assert ingest.table(spark).count() == 3


def test_career_totals_stream(spark, scratch):
    folder, job = f"{scratch}/landing", CareerTotalsStream(f"{scratch}/totals")
    for run in range(len(RUNS)):
        land(spark, folder, run)
        job.run(stream(spark, folder))
    got = {r.player_id: (r.lines, r.pts) for r in job.totals(spark).collect()}
    lines, _ = batch_lines(spark)
    want = {r.player_id: (r.lines, r.pts) for r in
            lines.groupBy("player_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("pts").alias("pts")).collect()}
    assert got == want == {1: (2, 19), 2: (1, 5)}


def test_games_per_day_stream(spark, scratch):
    folder, job = f"{scratch}/landing", GamesPerDayStream(f"{scratch}/days")
    for run in range(len(RUNS)):
        land(spark, folder, run)
        job.run(stream(spark, folder))
    got = {r.game_day: r.games for r in job.counts(spark).collect()}
    assert got == {dt.date(2001, 1, 1): 2, dt.date(2001, 1, 3): 1}


def test_bio_ingest_over_runs(spark, scratch):
    import json

    def body(gp):
        return json.dumps({"LeagueDashPlayerBioStats": [{"PLAYER_ID": 1, "GP": gp}, {"PLAYER_ID": 2, "GP": 1},
                                                         {"PLAYER_ID": 1, "GP": gp + 1}]})
    schema = "season int, listing bigint, stored_at timestamp_ntz, body string"
    runs = [[(2000, 7, ts(1), body(10))],
            [(2000, 7, ts(3), '{"error": "rate limited"}'), (2000, 7, ts(2), body(20))],
            [(2000, 7, ts(1), body(10))]]
    folder, ingest = f"{scratch}/landing", BioIngest(f"{scratch}/bios")
    for rows in runs:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        ingest.run(spark.readStream.schema(schema).parquet(folder))
    got = {r.player_id: r.games_played for r in ingest.table(spark).collect()}
    allrows = spark.createDataFrame([r for run in runs for r in run], schema)
    want = {r.player_id: r.games_played for r in
            bios.merge_player_seasons(None, bios.bio_entries(bios.decode_bios(allrows))).collect()}
    assert got == want == {1: 21, 2: 1}


def test_replayed_batches_change_nothing(spark, scratch):
    ingest = GameIngest(f"{scratch}/ingest")
    first = game_files(spark, RUNS[0])
    second = game_files(spark, RUNS[1])
    ingest.process_batch(first, 0)
    ingest.process_batch(second, 1)
    once = sorted((tuple(r) for r in ingest.table(spark).collect()), key=repr)
    # A batch is replayed after a failure with the same id and the same rows.
    ingest.process_batch(second, 1)
    ingest.process_batch(first, 0)
    ingest.process_batch(second, 1)
    assert sorted((tuple(r) for r in ingest.table(spark).collect()), key=repr) == once
    assert sorted((r.pts for r in ingest.table(spark).collect()), key=repr) == [12, 5, 7, None]

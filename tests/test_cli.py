"""The command line runs a job and writes its result."""

import os

from courtline.__main__ import main


def test_cli_writes_result(spark, data_root, scratch):
    out = f"{scratch}/avg"
    main(["career_averages", "--root", os.path.join(data_root, "sf0.001"), "--output", out, "--format", "json"])
    back = spark.read.json(out)
    assert set(back.columns) == {"player_name", "avg"} and back.count() > 0


def test_cli_passes_job_parameters(spark, data_root, scratch):
    out = f"{scratch}/leaders"
    main(["season_scoring_leaders", "--root", os.path.join(data_root, "sf0.001"), "--set", "k=1",
          "--output", out, "--format", "parquet"])
    back = spark.read.parquet(out)
    assert back.count() > 0 and back.where("rank > 1").count() == 0

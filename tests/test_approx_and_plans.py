"""Approximate aggregates against exact answers, and the shape of the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from courtline.operators import careers, seasons
from courtline.plans.careers import typed_lines
from courtline.sources.raw import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_within_five_percent(spark, root):
    raw = read_table(spark, root, "box_lines")
    approx = seasons.approx_distinct_players(raw)
    pid = F.col("player_id")
    exact = raw.groupBy("season", "team_abbreviation").agg(F.count_distinct(F.when(pid != "", pid)).alias("n"))
    joined = approx.join(exact, ["season", "team_abbreviation"], "full").collect()
    assert joined and all(abs(r.players - r.n) <= 0.05 * r.n for r in joined)


def test_approx_quantiles_within_rank_error(spark, root):
    lines = typed_lines(spark, root).where(F.col("pts").isNotNull())
    got = {r.season: r for r in seasons.approx_points_quantiles(lines).collect()}
    values = {}
    for r in lines.select("season", "pts").collect():
        values.setdefault(r.season, []).append(r.pts)
    assert set(got) == set(values)
    for season, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[season].p50), (0.9, got[season].p90), (0.99, got[season].p99)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_career_plans_stay_in_the_jvm(spark, root):
    lines = typed_lines(spark, root)
    for df in (careers.career_totals(lines), careers.top_rank_counts(lines), careers.career_averages(lines),
               careers.threshold_game_counts(lines), careers.single_game_leaders(lines)):
        text = plan_text(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_and_group_limit(spark, root):
    lines = typed_lines(spark, root)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in plan_text(careers.single_game_leaders(lines))
        assert "WindowGroupLimit" in plan_text(careers.top_ranks_per_game(lines))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark, root):
    df = careers.career_points_for_name(typed_lines(spark, root, "x"), "x")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pts:string,player_name:string>" in text or \
        "ReadSchema: struct<player_name:string,pts:string>" in text
    assert "PushedFilters: [IsNotNull(player_name), EqualTo(player_name,x)]" in text


def test_typing_is_split_into_two_compiled_projections(spark, root):
    text = plan_text(typed_lines(spark, root))
    assert text.count("Project [") >= 2
    assert "EvalPython" not in text

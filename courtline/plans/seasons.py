"""Season reports over the legacy box lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import seasons
from courtline.operators.games import one_document_per_game, player_lines
from courtline.plans.careers import typed_lines
from courtline.plans.sqlparts import BUILT_LINES_CTE, TYPED_LINES_CTE
from courtline.sources.raw import read_table


def season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Games, totals and points per game per (player id, season)."""
    return seasons.season_totals(typed_lines(spark, root))


def season_scoring_leaders(spark: SparkSession, root: str, k: int = 10, min_games: int = 1) -> DataFrame:
    """The ``k`` best scorers by points per game in each season, ties included."""
    return seasons.season_scoring_leaders(typed_lines(spark, root), k, min_games)


def single_game_records_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Best single-game value of each main stat per season with every line reaching it."""
    return seasons.single_game_records_by_season(typed_lines(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per (season, team code)."""
    return seasons.approx_distinct_players(read_table(spark, root, "box_lines"))


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of single-game points per season."""
    return seasons.approx_points_quantiles(typed_lines(spark, root))


def team_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: games, totals and points per game from the archive; a game stored twice counts once."""
    from courtline.plans.games import classified_documents

    documents = one_document_per_game(classified_documents(spark, root))
    return seasons.team_season_totals(player_lines(documents))


def scoring_streaks(spark: SparkSession, root: str, floor: int = 20) -> DataFrame:
    """Longest run of consecutive games with 20 or more points per player id."""
    return seasons.scoring_streaks(typed_lines(spark, root), floor)


_W = f"WITH {TYPED_LINES_CTE}"

SEASON_TOTALS_SQL = f"""{_W}
SELECT player_id, season, count(DISTINCT game_id) FILTER (WHERE pts IS NOT NULL) AS games,
  sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast, avg(pts) AS ppg
FROM typed_lines WHERE player_id IS NOT NULL GROUP BY player_id, season"""

SEASON_SCORING_LEADERS_SQL = f"""{_W},
per AS (SELECT player_id, season, avg(pts) AS ppg, count(pts) AS n FROM typed_lines
        WHERE player_id IS NOT NULL GROUP BY player_id, season),
ranked AS (SELECT season, player_id, ppg,
             CAST(rank() OVER (PARTITION BY season ORDER BY ppg DESC) AS INTEGER) AS rank
           FROM per WHERE n >= 1 AND ppg IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10"""

SINGLE_GAME_RECORDS_BY_SEASON_SQL = f"""{_W},
long AS (
  SELECT season, game_id, player_id, 'pts' AS stat, pts AS value FROM typed_lines
  UNION ALL SELECT season, game_id, player_id, 'reb', reb FROM typed_lines
  UNION ALL SELECT season, game_id, player_id, 'ast', ast FROM typed_lines
  UNION ALL SELECT season, game_id, player_id, 'stl', stl FROM typed_lines
  UNION ALL SELECT season, game_id, player_id, 'blk', blk FROM typed_lines),
best AS (SELECT season, stat, max(value) AS value FROM long WHERE value IS NOT NULL GROUP BY season, stat)
SELECT DISTINCT l.season, l.stat, l.value, l.game_id, l.player_id
FROM long l JOIN best b ON l.season = b.season AND l.stat = b.stat AND l.value = b.value"""

# The lines of one document per game.
TEAM_SEASON_TOTALS_SQL = f"""WITH {BUILT_LINES_CTE.replace("FROM kept_docs),", "FROM game_docs),")}
SELECT team_abbreviation, season, count(DISTINCT game_id) AS games, sum(pts)::BIGINT AS pts,
  sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast, sum(stl)::BIGINT AS stl, sum(blk)::BIGINT AS blk,
  sum("to")::BIGINT AS "to",
  CASE WHEN count(DISTINCT game_id) > 0 THEN sum(pts) / count(DISTINCT game_id) END AS ppg
FROM built_lines WHERE team_abbreviation IS NOT NULL GROUP BY team_abbreviation, season"""

SCORING_STREAKS_SQL = f"""{_W},
g AS (SELECT player_id, season, game_id, coalesce(max(pts) >= 20, false) AS hit FROM typed_lines
      WHERE player_id IS NOT NULL AND game_id IS NOT NULL GROUP BY player_id, season, game_id),
n AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season, game_id)
        - row_number() OVER (PARTITION BY player_id, hit ORDER BY season, game_id) AS island FROM g),
runs AS (SELECT player_id, count(*) AS len FROM n WHERE hit GROUP BY player_id, island)
SELECT g.player_id, count(*) AS games, coalesce((SELECT max(len) FROM runs r WHERE r.player_id = g.player_id), 0) AS longest
FROM g GROUP BY g.player_id"""

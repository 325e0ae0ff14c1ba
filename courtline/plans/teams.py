"""Team reports built from the legacy box lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import teams
from courtline.plans.careers import typed_lines
from courtline.plans.sqlparts import TYPED_LINES_CTE, lenient_int_sql, typed_column_sql
from courtline.schemas import BOX_NAMES
from courtline.sources.raw import read_table


def team_game_scores(spark: SparkSession, root: str) -> DataFrame:
    """Points per team per game, each exact row counted once."""
    return teams.team_game_scores(read_table(spark, root, "box_lines"))


def game_results(spark: SparkSession, root: str) -> DataFrame:
    """Winner, loser and score of every two-team game."""
    return teams.game_results(teams.team_game_scores(read_table(spark, root, "box_lines")))


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses and home wins per team and season."""
    return teams.team_season_records(teams.team_game_scores(read_table(spark, root, "box_lines")))


def team_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Who played for each team in each season."""
    return teams.team_rosters(typed_lines(spark, root))


def players_on_several_teams(spark: SparkSession, root: str) -> DataFrame:
    """Players listed for two or more teams within a season."""
    return teams.players_on_several_teams(teams.team_rosters(typed_lines(spark, root)))


def team_four_factors(spark: SparkSession, root: str) -> DataFrame:
    """Season four factors per team (shooting, turnovers, offensive rebounding, free throws)."""
    return teams.team_four_factors(read_table(spark, root, "box_lines"))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins and mean margin per pair of teams and season."""
    return teams.head_to_head(teams.team_game_scores(read_table(spark, root, "box_lines")))


_DISTINCT_TYPED = ("distinct_lines AS (SELECT " + ", ".join(typed_column_sql(c) for c in BOX_NAMES)
                   + ", season FROM (SELECT DISTINCT * FROM box_lines))")

_SCORES = f"""{_DISTINCT_TYPED},
scores AS (SELECT game_id, team_abbreviation, max(season) AS season,
             coalesce(sum(pts), 0)::BIGINT AS pts, count(*) AS players,
             coalesce(bool_or(home_game), false) AS home
           FROM distinct_lines WHERE team_abbreviation IS NOT NULL
           GROUP BY game_id, team_abbreviation)"""

TEAM_GAME_SCORES_SQL = f"""WITH {_SCORES}
SELECT * FROM scores"""

_RESULTS = f"""{_SCORES},
games AS (SELECT game_id, max(season) AS season, max(pts) AS hi, min(pts) AS lo,
            arg_max(team_abbreviation, pts) AS top, arg_min(team_abbreviation, pts) AS bottom,
            arg_max(home, pts) AS top_home
          FROM scores GROUP BY game_id HAVING count(*) = 2),
results AS (SELECT game_id, season,
              CASE WHEN hi > lo THEN top END AS winner, CASE WHEN hi > lo THEN bottom END AS loser,
              hi AS winner_pts, lo AS loser_pts, hi - lo AS margin,
              CASE WHEN hi > lo THEN top_home END AS winner_home
            FROM games)"""

GAME_RESULTS_SQL = f"""WITH {_RESULTS}
SELECT game_id, season, winner, loser, winner_pts, loser_pts, margin FROM results"""

TEAM_SEASON_RECORDS_SQL = f"""WITH {_RESULTS},
sides AS (SELECT winner AS team_abbreviation, season, 1 AS w, 0 AS l, CASE WHEN winner_home THEN 1 ELSE 0 END AS hw
          FROM results WHERE winner IS NOT NULL
          UNION ALL
          SELECT loser, season, 0, 1, 0 FROM results WHERE winner IS NOT NULL)
SELECT team_abbreviation, season, sum(w)::BIGINT AS wins, sum(l)::BIGINT AS losses,
  sum(hw)::BIGINT AS home_wins
FROM sides GROUP BY team_abbreviation, season"""

_ROSTERS = """rosters AS (SELECT team_abbreviation, season, player_id, min(player_name) AS name,
             count(DISTINCT game_id) AS games
           FROM typed_lines WHERE team_abbreviation IS NOT NULL AND player_id IS NOT NULL
           GROUP BY team_abbreviation, season, player_id)"""


def _with_typed(body: str) -> str:
    return f"WITH {TYPED_LINES_CTE}, {body}"


TEAM_ROSTERS_SQL = _with_typed(_ROSTERS) + "\nSELECT * FROM rosters"

PLAYERS_ON_SEVERAL_TEAMS_SQL = _with_typed(_ROSTERS) + """
SELECT player_id, season, list_sort(list(DISTINCT team_abbreviation)) AS teams
FROM rosters GROUP BY player_id, season HAVING count(DISTINCT team_abbreviation) >= 2"""

_TOTALS = """totals AS (SELECT game_id, team_abbreviation, max(season) AS season,
             coalesce(sum(fgm), 0) AS fgm, coalesce(sum(fga_i), 0) AS fga, coalesce(sum(fg3m), 0) AS fg3m,
             coalesce(sum(ftm), 0) AS ftm, coalesce(sum(fta), 0) AS fta, coalesce(sum(oreb), 0) AS oreb,
             coalesce(sum(dreb), 0) AS dreb, coalesce(sum("to"), 0) AS "to"
           FROM (SELECT *, """ + lenient_int_sql("fga") + """ AS fga_i FROM distinct_lines)
           WHERE team_abbreviation IS NOT NULL GROUP BY game_id, team_abbreviation),
two AS (SELECT *, sum(dreb) OVER (PARTITION BY game_id) - dreb AS opp_dreb,
          count(*) OVER (PARTITION BY game_id) AS teams FROM totals),
season AS (SELECT team_abbreviation, season, count(*) AS games, sum(fgm) AS fgm, sum(fga) AS fga,
             sum(fg3m) AS fg3m, sum(ftm) AS ftm, sum(fta) AS fta, sum(oreb) AS oreb,
             sum(opp_dreb) AS opp_dreb, sum("to") AS "to"
           FROM two WHERE teams = 2 GROUP BY team_abbreviation, season)"""

TEAM_FOUR_FACTORS_SQL = f"""WITH {_DISTINCT_TYPED}, {_TOTALS}
SELECT team_abbreviation, season, games,
  CASE WHEN fga <> 0 THEN (fgm + 0.5 * fg3m)::DOUBLE / fga END AS efg_pct,
  CASE WHEN fga + 0.44 * fta + "to" <> 0 THEN "to"::DOUBLE / (fga + 0.44 * fta + "to") END AS tov_pct,
  CASE WHEN oreb + opp_dreb <> 0 THEN oreb::DOUBLE / (oreb + opp_dreb) END AS orb_pct,
  CASE WHEN fga <> 0 THEN ftm::DOUBLE / fga END AS ft_rate
FROM season"""

HEAD_TO_HEAD_SQL = f"""WITH {_SCORES},
g AS (SELECT game_id, max(season) AS season, min(team_abbreviation) AS team_a, max(team_abbreviation) AS team_b,
        arg_min(pts, team_abbreviation) AS a_pts, arg_max(pts, team_abbreviation) AS b_pts
      FROM scores GROUP BY game_id HAVING count(*) = 2)
SELECT season, team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a_pts > b_pts) AS a_wins,
  count(*) FILTER (WHERE b_pts > a_pts) AS b_wins, avg(abs(a_pts - b_pts)) AS avg_margin
FROM g GROUP BY season, team_a, team_b"""

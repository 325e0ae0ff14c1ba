"""Career and single-game reports over the legacy box lines.

Each job types the raw lines as the import does and answers one question.
The SQL texts restate each result for DuckDB over the raw ``box_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import careers
from courtline.operators.box_lines import type_box_lines
from courtline.plans.sqlparts import TYPED_LINES_CTE, exact_mean_sql, lenient_int_sql
from courtline.sources.raw import read_table


def typed_lines(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The legacy lines typed as the box-score table.

    With ``name``, only lines of that exact name are read.  Typing keeps any
    non-empty name as given, so the filter is applied to the raw column, where
    Parquet can skip row groups with it.
    """
    raw = read_table(spark, root, "box_lines")
    if name is not None:
        raw = raw.where(F.col("player_name") == name)
    return type_box_lines(raw)


def most_listed_name(lines: DataFrame) -> str | None:
    """The non-null name on the most lines (smallest on ties), used as a default player."""
    row = (lines.where(F.col("player_name").isNotNull()).groupBy("player_name").count()
           .orderBy(F.desc("count"), "player_name").limit(1).collect())
    return row[0][0] if row else None


def career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Career totals of the counting stats per exact player name."""
    return careers.career_totals(typed_lines(spark, root))


def career_points_for_name(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Career points of one exact name; by default the most listed name."""
    name = name if name is not None else most_listed_name(typed_lines(spark, root))
    return careers.career_points_for_name(typed_lines(spark, root, name), name)


def career_averages(spark: SparkSession, root: str, stat: str = "reb") -> DataFrame:
    """A stat (rebounds) per game per name, rounded to two places, best first."""
    return careers.career_averages(typed_lines(spark, root), stat)


def threshold_game_counts(spark: SparkSession, root: str, pts: int = 9, reb: int = 9, ast: int = 9) -> DataFrame:
    """Games with all three stats above their bounds (triple-doubles) per name, most first."""
    return careers.threshold_game_counts(typed_lines(spark, root), {"pts": pts, "reb": reb, "ast": ast})


def double_doubles(spark: SparkSession, root: str) -> DataFrame:
    """Games with two or more of points, rebounds, assists, steals and blocks at ten or more, per name."""
    return careers.double_figure_games(typed_lines(spark, root))


def rank_within_game(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its dense points rank inside its game."""
    ranked = careers.rank_within_game(typed_lines(spark, root))
    return ranked.select("game_id", "player_id", "player_name", "pts", "rank")


def top_ranks_per_game(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Lines holding the ``n`` best distinct point totals of each game."""
    top = careers.top_ranks_per_game(typed_lines(spark, root), n)
    return top.select("game_id", "player_id", "player_name", "pts", "rank")


def top_rank_counts(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """How often each name was among a game's ``n`` best scorers, most first."""
    return careers.top_rank_counts(typed_lines(spark, root), n)


def single_game_leaders(spark: SparkSession, root: str, stat: str = "pts", k: int = 10) -> DataFrame:
    """The ``k`` best single-game lines by one stat."""
    return careers.single_game_leaders(typed_lines(spark, root), stat, k)


def player_game_log(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Every line of one exact name in game order; by default the most listed name."""
    name = name if name is not None else most_listed_name(typed_lines(spark, root))
    return careers.player_game_log(typed_lines(spark, root, name), name)


def career_totals_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per player id with every name used."""
    return careers.career_totals_by_id(typed_lines(spark, root))


def namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several player ids."""
    return careers.namesakes(typed_lines(spark, root))


def career_highs(spark: SparkSession, root: str) -> DataFrame:
    """Career-high points per player id and how often it was reached."""
    return careers.career_highs(typed_lines(spark, root))


def home_away_splits(spark: SparkSession, root: str) -> DataFrame:
    """Points per game at home and away per player id."""
    return careers.home_away_splits(typed_lines(spark, root))


def shooting_percentages(spark: SparkSession, root: str) -> DataFrame:
    """Career shooting percentages per player id."""
    return careers.shooting_percentages(typed_lines(spark, root))


def minutes_and_plus_minus(spark: SparkSession, root: str) -> DataFrame:
    """Career minutes and plus-minus per player id."""
    return careers.minutes_and_plus_minus(typed_lines(spark, root))


_W = f"WITH {TYPED_LINES_CTE}"

CAREER_TOTALS_SQL = f"""{_W}
SELECT player_name, count(*) AS lines,
  sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast,
  sum(stl)::BIGINT AS stl, sum(blk)::BIGINT AS blk, sum("to")::BIGINT AS "to",
  sum(oreb)::BIGINT AS oreb, sum(dreb)::BIGINT AS dreb, sum(fgm)::BIGINT AS fgm,
  sum(fg3m)::BIGINT AS fg3m, sum(fg3a)::BIGINT AS fg3a, sum(ftm)::BIGINT AS ftm,
  sum(fta)::BIGINT AS fta
FROM typed_lines GROUP BY player_name"""

_TOP_NAME = """(SELECT player_name FROM typed_lines WHERE player_name IS NOT NULL
  GROUP BY player_name ORDER BY count(*) DESC, player_name LIMIT 1)"""

CAREER_POINTS_FOR_NAME_SQL = f"""{_W}
SELECT player_name, sum(pts)::BIGINT AS pts FROM typed_lines
WHERE player_name = {_TOP_NAME} GROUP BY player_name"""

CAREER_AVERAGES_SQL = f"""{_W}
SELECT player_name, {exact_mean_sql('sum(reb)', 'count(reb)')} AS avg
FROM typed_lines GROUP BY player_name ORDER BY avg DESC NULLS LAST, player_name"""

THRESHOLD_GAME_COUNTS_SQL = f"""{_W}
SELECT player_name, count(*) AS count FROM typed_lines
WHERE pts > 9 AND reb > 9 AND ast > 9 GROUP BY player_name ORDER BY count DESC, player_name"""

DOUBLE_DOUBLES_SQL = f"""{_W}
SELECT player_name, count(*) AS count FROM typed_lines
WHERE (CASE WHEN pts >= 10 THEN 1 ELSE 0 END) + (CASE WHEN reb >= 10 THEN 1 ELSE 0 END)
    + (CASE WHEN ast >= 10 THEN 1 ELSE 0 END) + (CASE WHEN stl >= 10 THEN 1 ELSE 0 END)
    + (CASE WHEN blk >= 10 THEN 1 ELSE 0 END) >= 2
GROUP BY player_name ORDER BY count DESC, player_name"""

_RANKED = """ranked AS (
  SELECT game_id, player_id, player_name, pts,
    CAST(dense_rank() OVER (PARTITION BY game_id ORDER BY pts DESC NULLS LAST) AS INTEGER) AS rank
  FROM typed_lines)"""

RANK_WITHIN_GAME_SQL = f"""{_W}, {_RANKED}
SELECT * FROM ranked"""

TOP_RANKS_PER_GAME_SQL = f"""{_W}, {_RANKED}
SELECT * FROM ranked WHERE rank <= 2"""

TOP_RANK_COUNTS_SQL = f"""{_W}, {_RANKED}
SELECT player_name, count(*) AS count FROM ranked WHERE rank <= 2
GROUP BY player_name ORDER BY count DESC, player_name"""

SINGLE_GAME_LEADERS_SQL = f"""{_W}
SELECT player_name, game_id, player_id, pts, reb, ast, stl, blk, "to" FROM typed_lines
ORDER BY pts DESC NULLS LAST, game_id ASC NULLS LAST, player_id ASC NULLS LAST LIMIT 10"""

PLAYER_GAME_LOG_SQL = f"""{_W}
SELECT season, game_id, player_name, team_abbreviation, pts, reb, ast, stl, blk, "to"
FROM typed_lines WHERE player_name = {_TOP_NAME} ORDER BY season, game_id"""

CAREER_TOTALS_BY_ID_SQL = f"""{_W}
SELECT player_id,
  coalesce(list_sort(list_distinct(list(player_name) FILTER (WHERE player_name IS NOT NULL))), []) AS names,
  count(*) AS lines, count(DISTINCT season) AS seasons,
  sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
FROM typed_lines WHERE player_id IS NOT NULL GROUP BY player_id"""

NAMESAKES_SQL = f"""{_W}
SELECT player_name, list_sort(list_distinct(list(player_id) FILTER (WHERE player_id IS NOT NULL))) AS ids,
  count(*) AS lines
FROM typed_lines WHERE player_name IS NOT NULL GROUP BY player_name
HAVING count(DISTINCT player_id) >= 2"""

CAREER_HIGHS_SQL = f"""{_W},
best AS (SELECT player_id, max(pts) AS high FROM typed_lines
         WHERE player_id IS NOT NULL AND pts IS NOT NULL GROUP BY player_id)
SELECT b.player_id, b.high, count(DISTINCT t.game_id) AS times, min(t.game_id) AS first_game
FROM best b JOIN typed_lines t ON t.player_id = b.player_id AND t.pts = b.high
GROUP BY b.player_id, b.high"""

HOME_AWAY_SPLITS_SQL = f"""{_W}
SELECT player_id, avg(pts) FILTER (WHERE home_game) AS home_ppg,
  avg(pts) FILTER (WHERE NOT home_game) AS away_ppg
FROM typed_lines WHERE player_id IS NOT NULL AND home_game IS NOT NULL GROUP BY player_id"""

SHOOTING_PERCENTAGES_SQL = f"""{_W},
s AS (SELECT player_id, sum(fgm)::BIGINT AS fgm, sum({lenient_int_sql('fga')})::BIGINT AS fga,
        sum(fg3m)::BIGINT AS fg3m, sum(fg3a)::BIGINT AS fg3a, sum(ftm)::BIGINT AS ftm,
        sum(fta)::BIGINT AS fta
      FROM typed_lines WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT player_id, fgm, fga,
  CASE WHEN fga <> 0 THEN fgm::DOUBLE / fga END AS fg_pct,
  CASE WHEN fg3a <> 0 THEN fg3m::DOUBLE / fg3a END AS fg3_pct,
  CASE WHEN fta <> 0 THEN ftm::DOUBLE / fta END AS ft_pct
FROM s"""

MINUTES_AND_PLUS_MINUS_SQL = f"""{_W}
SELECT player_id, count({lenient_int_sql('min')}) AS played,
  sum({lenient_int_sql('min')})::BIGINT AS minutes,
  sum({lenient_int_sql('plus_minus')})::BIGINT AS plus_minus
FROM typed_lines WHERE player_id IS NOT NULL GROUP BY player_id"""

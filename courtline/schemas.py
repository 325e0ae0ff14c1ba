"""Column layouts of the raw feed documents and of the typed tables.

Each typed table is declared once as a list of (column, JSON key, type);
every Spark schema and column order used elsewhere is derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Box-score table in export order: (column, JSON key in a PlayerStats entry, stored type).
# home_game has no key of its own; it is derived from the team code and the file name.
BOX_COLUMNS = [
    ("player_id", "PLAYER_ID", "int"),
    ("min", "MIN", "string"),
    ("pts", "PTS", "int"),
    ("oreb", "OREB", "int"),
    ("dreb", "DREB", "int"),
    ("reb", "REB", "int"),
    ("ast", "AST", "int"),
    ("stl", "STL", "int"),
    ("blk", "BLK", "int"),
    ("to", "TO", "int"),
    ("ftm", "FTM", "int"),
    ("fta", "FTA", "int"),
    ("fgm", "FGM", "int"),
    ("fga", "FGA", "string"),
    ("fg3m", "FG3M", "int"),
    ("fg3a", "FG3A", "int"),
    ("player_name", "PLAYER_NAME", "string"),
    ("team_id", "TEAM_ID", "string"),
    ("team_abbreviation", "TEAM_ABBREVIATION", "string"),
    ("start_position", "START_POSITION", "string"),
    ("plus_minus", "PLUS_MINUS", "string"),
    ("game_id", "GAME_ID", "string"),
    ("home_game", None, "boolean"),
]

# Player-bio table in export order: (column, JSON key in a bio entry, stored type).
BIO_COLUMNS = [
    ("player_id", "PLAYER_ID", "int"),
    ("player_name", "PLAYER_NAME", "string"),
    ("player_height", "PLAYER_HEIGHT", "string"),
    ("player_height_inches", "PLAYER_HEIGHT_INCHES", "int"),
    ("player_weight", "PLAYER_WEIGHT", "int"),
    ("age", "AGE", "decimal(10,5)"),
    ("college", "COLLEGE", "string"),
    ("country", "COUNTRY", "string"),
    ("draft_number", "DRAFT_NUMBER", "int"),
    ("draft_round", "DRAFT_ROUND", "int"),
    ("draft_year", "DRAFT_YEAR", "int"),
    ("games_played", "GP", "int"),
    ("pts", "PTS", "decimal(10,5)"),
    ("reb", "REB", "decimal(10,5)"),
    ("ast", "AST", "decimal(10,5)"),
    ("usg_pct", "USG_PCT", "decimal(10,5)"),
    ("ts_pct", "TS_PCT", "decimal(10,5)"),
    ("dreb_pct", "DREB_PCT", "decimal(10,5)"),
    ("oreb_pct", "OREB_PCT", "decimal(10,5)"),
    ("ast_pct", "AST_PCT", "decimal(10,5)"),
    ("net_rating", "NET_RATING", "decimal(10,5)"),
    ("team_abbreviation", "TEAM_ABBREVIATION", "string"),
    ("team_id", "TEAM_ID", "string"),
]

BOX_NAMES = [name for name, _, _ in BOX_COLUMNS]
BIO_NAMES = [name for name, _, _ in BIO_COLUMNS]
BOX_INT_NAMES = [name for name, _, kind in BOX_COLUMNS if kind == "int"]
BOX_TEXT_NAMES = [name for name, _, kind in BOX_COLUMNS if kind == "string"]
BIO_INT_NAMES = [name for name, _, kind in BIO_COLUMNS if kind == "int"]
BIO_DECIMAL_NAMES = [name for name, _, kind in BIO_COLUMNS if kind.startswith("decimal")]

# Keys of the objects in a game document's PlayerStats list, in feed order.
PLAYER_STAT_KEYS = [
    "GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_CITY", "PLAYER_ID", "PLAYER_NAME",
    "NICKNAME", "START_POSITION", "COMMENT", "MIN", "FGM", "FGA", "FG3M", "FG3A", "FTM",
    "FTA", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TO", "PTS", "FG_PCT", "FG3_PCT",
    "FT_PCT", "PF", "PLUS_MINUS",
]

# Keys of the objects in a game document's TeamStats list, in feed order.
TEAM_STAT_KEYS = ["GAME_ID", "TEAM_ID", "TEAM_NAME", "TEAM_ABBREVIATION", "TEAM_CITY"]

# Set in the element that the decoder reads after a body, to tell that the body ended where it should.
PARSED_TO_END = "_parsed_to_end"


def _text_struct(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


_TYPES = {
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "decimal(10,5)": T.DecimalType(10, 5),
}


def _table_schema(columns, with_season: bool) -> T.StructType:
    fields = [T.StructField(name, _TYPES[kind]) for name, _, kind in columns]
    if with_season:
        fields.append(T.StructField("season", T.IntegerType()))
    return T.StructType(fields)


# Every leaf is read as text: a JSON number keeps its text and a quoted number
# loses its quotes, so dirty values survive to the lenient casts.
PLAYER_STAT = _text_struct(PLAYER_STAT_KEYS)
TEAM_STAT = _text_struct(TEAM_STAT_KEYS)
BIO_ENTRY = _text_struct([key for _, key, _ in BIO_COLUMNS])

GAME_DOCUMENT = T.StructType([
    T.StructField("TeamStats", T.ArrayType(TEAM_STAT)),
    T.StructField("PlayerStats", T.ArrayType(PLAYER_STAT)),
])

# The part of a game document that the box-score lines are made from.
LINES_DOCUMENT = T.StructType([
    T.StructField("TeamStats", T.ArrayType(_text_struct(["TEAM_CITY"]))),
    T.StructField("PlayerStats", T.ArrayType(_text_struct([key for _, key, _ in BOX_COLUMNS if key]))),
])

BIO_DOCUMENT = T.StructType([
    T.StructField("LeagueDashPlayerBioStats", T.ArrayType(BIO_ENTRY)),
])

BOX_TABLE = _table_schema(BOX_COLUMNS, with_season=True)
BIO_TABLE = _table_schema(BIO_COLUMNS, with_season=True)

# Flat text layouts: the legacy export and headerless CSV files hold every field as text.
BOX_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in BOX_NAMES])
BIO_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in BIO_NAMES + ["season"]])

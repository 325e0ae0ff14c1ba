"""Small hand-built inputs shaped like the feed tables (names and values are made up for tests)."""

from __future__ import annotations

import datetime as dt
import json

from courtline.schemas import BOX_NAMES

# Eleven lines over three games; players 2 and 6 share the name "Bo", player 5 did not play.
GOLDEN_LINES = [
    ("1", 1, "Ash", 30, 10, 10),
    ("1", 2, "Bo", 30, 9, 12),
    ("1", 3, "Cy, Jr.", 20, 11, 10),
    ("1", 4, "Dee", 5, 2, 1),
    ("1", 5, "Eli", None, None, None),
    ("2", 1, "Ash", 10, 10, 10),
    ("2", 2, "Bo", 10, 4, 3),
    ("2", 5, "Eli", None, None, None),
    ("3", 1, "Ash", 8, 3, 2),
    ("3", 6, "Bo", 25, 7, 1),
    ("3", 4, "Dee", 12, 5, 0),
]


def text(v):
    return None if v is None else str(v)


def golden_box_lines(spark):
    """The golden lines as raw legacy text rows (season 2000)."""
    rows = []
    for game, pid, name, pts, reb, ast in GOLDEN_LINES:
        row = {c: "" for c in BOX_NAMES}
        row.update(player_id=str(pid), player_name=name, game_id=game, pts=text(pts) or "",
                   reb=text(reb) or "", ast=text(ast) or "", home_game="true",
                   team_abbreviation="AAA")
        rows.append(tuple(row[c] for c in BOX_NAMES) + (2000,))
    schema = ", ".join(f"`{c}` string" for c in BOX_NAMES) + ", season int"
    return spark.createDataFrame(rows, schema)


def player(pid, name, team="AAA", pts=10, reb=5, ast=3, minutes="30:00", **extra):
    """One PlayerStats object of a made-up game document."""
    p = {"GAME_ID": extra.pop("game_id", "0020000001"), "TEAM_ID": 100, "TEAM_ABBREVIATION": team,
         "TEAM_CITY": "Alder", "PLAYER_ID": pid, "PLAYER_NAME": name, "START_POSITION": "F",
         "COMMENT": "", "MIN": minutes, "FGM": 4, "FGA": 9, "FG3M": 1, "FG3A": 3, "FTM": 1,
         "FTA": 2, "OREB": 1, "DREB": 4, "REB": reb, "AST": ast, "STL": 1, "BLK": 0, "TO": 2,
         "PTS": pts, "PLUS_MINUS": -4.0}
    p.update(extra)
    return p


def game_doc(players, first_city="Alder", teams=True):
    doc = {"resource": "boxscore"}
    if teams:
        doc["TeamStats"] = [{"TEAM_CITY": first_city, "TEAM_ABBREVIATION": "AAA"},
                            {"TEAM_CITY": "Birch", "TEAM_ABBREVIATION": "BBB"}]
    if players is not None:
        doc["PlayerStats"] = players
    return json.dumps(doc)


def ts(day, hour=0):
    return dt.datetime(2000, 1, day, hour)


def game_files(spark, rows):
    """rows: (path, stored_at, body)."""
    return spark.createDataFrame(rows, "path string, stored_at timestamp_ntz, body string")

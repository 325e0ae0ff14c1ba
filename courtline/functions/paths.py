"""Archive keys and the facts they carry.

A game document is stored as
``box_score/<season>/<yyyy>/<MM>/<dd>/<game id>-<home><visitor>.json``, so its
season, game day, game id and both team codes can be read off the key.
A bio listing is stored as ``player/player_bio_stats/<season>.json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    return F.substring_index(_col(path), "/", -1)


def is_game_json(path) -> Column:
    """Finished game documents only; unfinished uploads end in ``.json.tmp``."""
    return _col(path).endswith(".json")


def matchup_from_path(path) -> Column:
    """The team codes of the file name: after its last hyphen, up to the next dot."""
    return F.substring_index(F.substring_index(file_name(path), "-", -1), ".", 1)


def home_code(path, home_first: bool = True) -> Column:
    m = matchup_from_path(path)
    return F.substring(m, 1, 3) if home_first else m.substr(F.lit(4), F.length(m))


def visitor_code(path, home_first: bool = True) -> Column:
    return home_code(path, not home_first)


def game_id_from_path(path) -> Column:
    """Text between the key's last slash and the file name's last hyphen."""
    return F.regexp_extract(file_name(path), r"^(.*)-", 1)


def season_from_path(path) -> Column:
    """The key's second segment as the season's start year."""
    return F.get(F.split(_col(path), "/"), 1).try_cast("int")


def game_day_from_path(path) -> Column:
    """The date spelled by the key's third to fifth segments."""
    parts = F.split(_col(path), "/")
    text = F.concat_ws("-", F.get(parts, 2), F.get(parts, 3), F.get(parts, 4))
    return F.try_to_date(text, "yyyy-MM-dd")


def matchup_from_gamecode(code) -> Column:
    """The part after the only slash of ``yyyyMMdd/HHHVVV``; null when there is not exactly one."""
    parts = F.split(_col(code), "/")
    return F.when(F.size(parts) == 2, F.get(parts, 1))


def archive_key(season, game_date, game_id, matchup) -> Column:
    """Where a game document belongs; any null part gives a null key."""
    return F.concat(
        F.lit("box_score/"), _col(season).cast("string"), F.lit("/"),
        F.date_format(_col(game_date), "yyyy/MM/dd"), F.lit("/"),
        _col(game_id), F.lit("-"), _col(matchup), F.lit(".json"),
    )


def bio_archive_key(season) -> Column:
    return F.concat(F.lit("player/player_bio_stats/"), _col(season).cast("string"), F.lit(".json"))


def publish_key(path) -> Column:
    """A local path relative to its first folder, as published to the object store."""
    return F.regexp_replace(_col(path), r"^[^/]*/?", "")

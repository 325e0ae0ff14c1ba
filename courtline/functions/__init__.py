"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from courtline.functions.casts import (
    int_from_trimmed,
    lenient_boolean,
    lenient_decimal,
    lenient_int,
    minutes_played,
    null_if_empty,
    round_stat,
    select_typed,
)
from courtline.functions.calendar import (
    date_from_parts,
    format_dates,
    next_day,
    previous_day,
    season_label,
    season_of_date,
)
from courtline.functions.paths import (
    archive_key,
    bio_archive_key,
    file_name,
    game_day_from_path,
    game_id_from_path,
    home_code,
    is_game_json,
    matchup_from_gamecode,
    matchup_from_path,
    publish_key,
    season_from_path,
    visitor_code,
)
from courtline.functions.payloads import decode_bio_document, decode_game_document, encode_payload

__all__ = [
    "archive_key", "bio_archive_key", "date_from_parts", "decode_bio_document",
    "decode_game_document", "encode_payload", "file_name", "format_dates",
    "game_day_from_path", "game_id_from_path", "home_code", "int_from_trimmed", "is_game_json",
    "lenient_boolean", "lenient_decimal", "lenient_int", "matchup_from_gamecode",
    "matchup_from_path", "minutes_played", "next_day", "null_if_empty", "previous_day",
    "publish_key", "round_stat", "season_from_path", "season_label", "season_of_date", "select_typed",
    "visitor_code",
]

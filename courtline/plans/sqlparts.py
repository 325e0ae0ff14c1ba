"""SQL building blocks for the SQL restatements of the jobs, written for DuckDB over the raw tables.

They restate the typing rules of the library in SQL so that a query's result
can be checked against an independent engine.
"""

from __future__ import annotations

from courtline.schemas import BOX_INT_NAMES, BOX_NAMES


def lenient_int_sql(x: str) -> str:
    """Integer part of numeric text, null for other text or 32-bit overflow."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({t}, '^[+-]?([0-9]*)', 1) END AS INTEGER) END)"
    )


def lenient_bool_sql(x: str) -> str:
    return f"(CASE lower(trim({x})) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def minutes_sql(x: str) -> str:
    """Leading signed integer of minutes text, as text."""
    lead = f"regexp_extract({x}, '^([+-]?[0-9]+)', 1)"
    return f"(CASE WHEN {lead} <> '' THEN CAST(TRY_CAST({lead} AS INTEGER) AS VARCHAR) END)"


def exact_mean_sql(total: str, count: str) -> str:
    """Mean rounded half up (away from zero) to two places, in integer arithmetic."""
    return (f"(CASE WHEN {count} > 0 THEN sign({total}) * "
            f"((abs({total}) * 200 + {count}) // ({count} * 2)) / 100.0 END)")


_INT_COLS = BOX_INT_NAMES
_ORDER = BOX_NAMES


def typed_column_sql(c: str, src: str = "") -> str:
    """One box column typed as the legacy import does, from its raw text."""
    q = f'{src}"{c}"'
    if c in _INT_COLS:
        return f'{lenient_int_sql(q)} AS "{c}"'
    if c == "home_game":
        return f'{lenient_bool_sql(q)} AS "{c}"'
    return f'nullif({q}, \'\') AS "{c}"'


# The legacy lines typed as the import does, as a CTE named typed_lines.
TYPED_LINES_CTE = (
    "typed_lines AS (SELECT "
    + ", ".join(typed_column_sql(c) for c in _ORDER)
    + ", season FROM box_lines)"
)

def _box_from_json(c: str) -> str:
    key = {"home_game": None}.get(c, c.upper())
    if c == "home_game":
        return "coalesce(json_extract_string(p, '$.TEAM_ABBREVIATION') = home, false) AS home_game"
    val = f"json_extract_string(p, '$.{key}')"
    if c == "min":
        return f"{minutes_sql(val)} AS min"
    if c in _INT_COLS:
        return f'{lenient_int_sql(val)} AS "{c}"'
    return f'{val} AS "{c}"'


# Current versions of game documents with their usability, as CTEs current_docs and classified_docs.
CLASSIFIED_DOCS_CTE = """
current_docs AS (
  SELECT path, max(stored_at) AS stored_at, arg_max(body, stored_at) AS body
  FROM game_files WHERE path LIKE '%.json' GROUP BY path),
classified_docs AS (
  SELECT path, stored_at, body,
    CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparsable'
         WHEN coalesce(json_type(body, '$.TeamStats'), 'NULL') <> 'ARRAY'
              OR json_array_length(body, '$.TeamStats') = 0 THEN 'no_team_stats'
         WHEN coalesce(json_type(body, '$.PlayerStats'), 'NULL') <> 'ARRAY' THEN 'no_player_stats'
    END AS reason,
    substr(split_part(regexp_extract(regexp_extract(path, '[^/]*$'), '[^-]*$'), '.', 1), 1, 3) AS home,
    TRY_CAST(split_part(path, '/', 2) AS INTEGER) AS season
  FROM current_docs)
"""

# Player lines built from the archive (all seasons), as a CTE named built_lines.
BUILT_LINES_CTE = (
    CLASSIFIED_DOCS_CTE
    + """,
kept_docs AS (
  SELECT * FROM classified_docs
  WHERE reason IS NULL
    AND NOT coalesce(json_extract_string(body, '$.TeamStats[0].TEAM_CITY') = 'Team', false)
    AND home NOT IN ('WST', 'EST')),
game_docs AS (
  SELECT * FROM kept_docs QUALIFY row_number() OVER (
    PARTITION BY coalesce(nullif(regexp_extract(path, '([^/]*)-[^/]*$', 1), ''), path)
    ORDER BY stored_at DESC, path DESC) = 1),
exploded AS (
  SELECT season, home, unnest(from_json(json_extract(body, '$.PlayerStats'), '["json"]')) AS p
  FROM kept_docs),
built_lines AS (SELECT """
    + ", ".join(_box_from_json(c) for c in _ORDER)
    + ", season FROM exploded)"
)

"""Every job with a SQL restatement text returns the same rows as that SQL run by DuckDB."""

import os

import pytest

from courtline.plans import bios, careers, checks, games, schedule, seasons, streams, teams
from tests.compare import diff, duckdb_rows

CASES = {
    "career_totals": (careers.career_totals, careers.CAREER_TOTALS_SQL),
    "career_points_for_name": (careers.career_points_for_name, careers.CAREER_POINTS_FOR_NAME_SQL),
    "career_averages": (careers.career_averages, careers.CAREER_AVERAGES_SQL),
    "threshold_game_counts": (careers.threshold_game_counts, careers.THRESHOLD_GAME_COUNTS_SQL),
    "double_doubles": (careers.double_doubles, careers.DOUBLE_DOUBLES_SQL),
    "rank_within_game": (careers.rank_within_game, careers.RANK_WITHIN_GAME_SQL),
    "top_ranks_per_game": (careers.top_ranks_per_game, careers.TOP_RANKS_PER_GAME_SQL),
    "top_rank_counts": (careers.top_rank_counts, careers.TOP_RANK_COUNTS_SQL),
    "single_game_leaders": (careers.single_game_leaders, careers.SINGLE_GAME_LEADERS_SQL),
    "player_game_log": (careers.player_game_log, careers.PLAYER_GAME_LOG_SQL),
    "career_totals_by_id": (careers.career_totals_by_id, careers.CAREER_TOTALS_BY_ID_SQL),
    "namesakes": (careers.namesakes, careers.NAMESAKES_SQL),
    "duplicate_player_lines": (checks.duplicate_player_lines, checks.DUPLICATE_PLAYER_LINES_SQL),
    "career_highs": (careers.career_highs, careers.CAREER_HIGHS_SQL),
    "home_away_splits": (careers.home_away_splits, careers.HOME_AWAY_SPLITS_SQL),
    "shooting_percentages": (careers.shooting_percentages, careers.SHOOTING_PERCENTAGES_SQL),
    "minutes_and_plus_minus": (careers.minutes_and_plus_minus, careers.MINUTES_AND_PLUS_MINUS_SQL),
    "season_totals": (seasons.season_totals, seasons.SEASON_TOTALS_SQL),
    "season_scoring_leaders": (seasons.season_scoring_leaders, seasons.SEASON_SCORING_LEADERS_SQL),
    "single_game_records_by_season": (seasons.single_game_records_by_season,
                                      seasons.SINGLE_GAME_RECORDS_BY_SEASON_SQL),
    "team_season_totals": (seasons.team_season_totals, seasons.TEAM_SEASON_TOTALS_SQL),
    "scoring_streaks": (seasons.scoring_streaks, seasons.SCORING_STREAKS_SQL),
    "team_game_scores": (teams.team_game_scores, teams.TEAM_GAME_SCORES_SQL),
    "game_results": (teams.game_results, teams.GAME_RESULTS_SQL),
    "team_season_records": (teams.team_season_records, teams.TEAM_SEASON_RECORDS_SQL),
    "team_rosters": (teams.team_rosters, teams.TEAM_ROSTERS_SQL),
    "players_on_several_teams": (teams.players_on_several_teams, teams.PLAYERS_ON_SEVERAL_TEAMS_SQL),
    "team_four_factors": (teams.team_four_factors, teams.TEAM_FOUR_FACTORS_SQL),
    "head_to_head": (teams.head_to_head, teams.HEAD_TO_HEAD_SQL),
    "latest_game_documents": (games.latest_game_documents, games.LATEST_GAME_DOCUMENTS_SQL),
    "build_box_scores": (games.build_box_scores, games.BUILD_BOX_SCORES_SQL),
    "reject_bad_documents": (games.reject_bad_documents, games.REJECT_BAD_DOCUMENTS_SQL),
    "all_star_games": (games.all_star_games, games.ALL_STAR_GAMES_SQL),
    "games_under_several_paths": (games.games_under_several_paths, games.GAMES_UNDER_SEVERAL_PATHS_SQL),
    "late_arrivals": (games.late_arrivals, games.LATE_ARRIVALS_SQL),
    "season_row_counts": (games.season_row_counts, games.SEASON_ROW_COUNTS_SQL),
    "import_box_lines": (games.import_box_lines, games.IMPORT_BOX_LINES_SQL),
    "box_history": (games.box_history, games.BOX_HISTORY_SQL),
    "rebuild_seasons": (games.rebuild_seasons, games.REBUILD_SEASONS_SQL),
    "export_box_csv": (games.export_box_csv, games.EXPORT_BOX_CSV_SQL),
    "publish_dataset": (games.publish_dataset, games.PUBLISH_DATASET_SQL),
    "archive_game_payloads": (games.archive_game_payloads, games.ARCHIVE_GAME_PAYLOADS_SQL),
    "latest_bio_listings": (bios.latest_bio_listings, bios.LATEST_BIO_LISTINGS_SQL),
    "build_player_bios": (bios.build_player_bios, bios.BUILD_PLAYER_BIOS_SQL),
    "drop_nameless_players": (bios.drop_nameless_players, bios.DROP_NAMELESS_PLAYERS_SQL),
    "upsert_player_seasons": (bios.upsert_player_seasons, bios.UPSERT_PLAYER_SEASONS_SQL),
    "export_bio_csv": (bios.export_bio_csv, bios.EXPORT_BIO_CSV_SQL),
    "bio_box_points_check": (bios.bio_box_points_check, bios.BIO_BOX_POINTS_CHECK_SQL),
    "game_manifest": (schedule.game_manifest, schedule.GAME_MANIFEST_SQL),
    "reject_bad_game_headers": (schedule.reject_bad_game_headers, schedule.REJECT_BAD_GAME_HEADERS_SQL),
    "yesterday_game_manifest": (schedule.yesterday_game_manifest, schedule.YESTERDAY_GAME_MANIFEST_SQL),
    "missing_game_documents": (schedule.missing_game_documents, schedule.MISSING_GAME_DOCUMENTS_SQL),
    "scoreboard_gaps": (schedule.scoreboard_gaps, schedule.SCOREBOARD_GAPS_SQL),
    "games_per_day": (schedule.games_per_day, schedule.GAMES_PER_DAY_SQL),
    "incremental_game_ingest": (streams.incremental_game_ingest, streams.INCREMENTAL_GAME_INGEST_SQL),
    "streaming_career_totals": (streams.streaming_career_totals, streams.STREAMING_CAREER_TOTALS_SQL),
    "streaming_games_per_day": (streams.streaming_games_per_day, streams.STREAMING_GAMES_PER_DAY_SQL),
    "incremental_bio_ingest": (streams.incremental_bio_ingest, streams.INCREMENTAL_BIO_INGEST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_restatement(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(root, "box_lines.parquet")):
        pytest.skip(f"no tables in {root}")
    job, sql = CASES[name]
    df = job(spark, root)
    cols, rows = df.columns, df.collect()
    dcols, drows = duckdb_rows(sql, root)
    problem = diff(cols, rows, dcols, drows)
    assert problem is None, problem

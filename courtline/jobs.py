"""Named jobs of (spark, root) for the command line."""

from __future__ import annotations

from courtline.plans import bios, careers, checks, daily_load, folders, forecasts, games, identities, rates, schedule, seasons, streams, teams

JOBS = {
    # careers and single games
    "career_totals": careers.career_totals,
    "career_points_for_name": careers.career_points_for_name,
    "career_averages": careers.career_averages,
    "threshold_game_counts": careers.threshold_game_counts,
    "double_doubles": careers.double_doubles,
    "rank_within_game": careers.rank_within_game,
    "top_ranks_per_game": careers.top_ranks_per_game,
    "top_rank_counts": careers.top_rank_counts,
    "single_game_leaders": careers.single_game_leaders,
    "player_game_log": careers.player_game_log,
    "career_totals_by_id": careers.career_totals_by_id,
    "namesakes": careers.namesakes,
    "career_highs": careers.career_highs,
    "home_away_splits": careers.home_away_splits,
    "shooting_percentages": careers.shooting_percentages,
    "minutes_and_plus_minus": careers.minutes_and_plus_minus,
    # seasons and teams
    "season_totals": seasons.season_totals,
    "season_scoring_leaders": seasons.season_scoring_leaders,
    "single_game_records_by_season": seasons.single_game_records_by_season,
    "approx_distinct_players": seasons.approx_distinct_players,
    "approx_points_quantiles": seasons.approx_points_quantiles,
    "team_season_totals": seasons.team_season_totals,
    "scoring_streaks": seasons.scoring_streaks,
    "team_game_scores": teams.team_game_scores,
    "game_results": teams.game_results,
    "team_season_records": teams.team_season_records,
    "team_rosters": teams.team_rosters,
    "players_on_several_teams": teams.players_on_several_teams,
    "team_four_factors": teams.team_four_factors,
    "head_to_head": teams.head_to_head,
    "duplicate_player_lines": checks.duplicate_player_lines,
    # archive and builds
    "latest_game_documents": games.latest_game_documents,
    "build_box_scores": games.build_box_scores,
    "reject_bad_documents": games.reject_bad_documents,
    "all_star_games": games.all_star_games,
    "games_under_several_paths": games.games_under_several_paths,
    "late_arrivals": games.late_arrivals,
    "season_row_counts": games.season_row_counts,
    "import_box_lines": games.import_box_lines,
    "box_history": games.box_history,
    "rebuild_seasons": games.rebuild_seasons,
    "export_box_csv": games.export_box_csv,
    "publish_dataset": games.publish_dataset,
    "archive_game_payloads": games.archive_game_payloads,
    "encode_game_payloads": games.encode_game_payloads,
    "latest_bio_listings": bios.latest_bio_listings,
    "build_player_bios": bios.build_player_bios,
    "drop_nameless_players": bios.drop_nameless_players,
    "upsert_player_seasons": bios.upsert_player_seasons,
    "export_bio_csv": bios.export_bio_csv,
    "bio_box_points_check": bios.bio_box_points_check,
    # schedule
    "game_manifest": schedule.game_manifest,
    "reject_bad_game_headers": schedule.reject_bad_game_headers,
    "yesterday_game_manifest": schedule.yesterday_game_manifest,
    "missing_game_documents": schedule.missing_game_documents,
    "scoreboard_gaps": schedule.scoreboard_gaps,
    "games_per_day": schedule.games_per_day,
    # streams and identities
    "incremental_game_ingest": streams.incremental_game_ingest,
    "streaming_career_totals": streams.streaming_career_totals,
    "streaming_games_per_day": streams.streaming_games_per_day,
    "incremental_bio_ingest": streams.incremental_bio_ingest,
    "resolve_player_identities": identities.resolve_player_identities,
    "box_arithmetic_check": checks.box_arithmetic_check,
    "document_corrections": checks.document_corrections,
    "player_games": games.player_games,
    "team_game_log": games.team_game_log,
    "player_season_bio_join": bios.player_season_bio_join,
    # daily work, ratings and forecasts
    "load_game_days": daily_load.load_game_days,
    "plan_fetches": schedule.plan_fetches,
    "compare_box_tables": games.compare_box_tables,
    "team_ratings": games.team_ratings,
    "project_player_scoring": forecasts.project_player_scoring,
    "forecast_games": forecasts.forecast_games,
    "similar_players": forecasts.similar_players,
    "player_season_rates": rates.player_season_rates,
    "team_stats": rates.team_stats,
    "player_impact": rates.player_impact,
    "player_game_features": rates.player_game_features,
    # over a folder of JSON files, with --set out=<where the tables go>
    "build_from_json_folder": folders.build_from_json_folder,
    "build_bios_from_json_folder": folders.build_bios_from_json_folder,
    "follow_json_folder": folders.follow_json_folder,
}

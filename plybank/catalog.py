"""Registry of CLI jobs, grouped by topic. Each job is named after its function."""

from plybank.audits import feeds, gaps, keys, usernames
from plybank.audits import star as star_audits
from plybank.graph import communities, components, strengths, wins
from plybank.models import (
    families,
    imputation,
    linking,
    outcomes,
    repertoires,
    screening,
    styles,
)
from plybank.notation import clocks, endgames, move_lists, pgn_files, tags
from plybank.openings import book, novelties, statistics, tree
from plybank.plans import (
    changes,
    daily,
    exports,
    ingest,
    other_banks,
    pruning,
    pulls,
    rebuild,
    refresh,
    repair,
    revisions,
    staging,
    star,
)
from plybank.players import activity, profiles, ratings, records, tournaments
from plybank.reports import estimates, summaries
from plybank.reports import star as star_reports
from plybank.sources import downloads
from plybank.streaming import archives, loading, monitors, results, tallies

TOPICS = {
    "Collecting": (
        downloads.load_player_list,
        downloads.land_downloads,
        pulls.next_pull_plan,
        pulls.archive_refetch_plan,
        pulls.newest_games_per_player,
    ),
    "Building the bank": (
        ingest.ingest_c_archives,
        ingest.ingest_l_feed,
        staging.stage_site,
        staging.stage_c_games,
        staging.stage_l_games,
        star.build_star_schema,
        star.dim_player,
        star.dim_opening,
        star.dim_time_class,
        star.dim_platform,
        rebuild.stage_ingested_raw,
        rebuild.raw_to_star,
        rebuild.landing_to_star,
    ),
    "Keeping it current": (
        daily.daily_landing_to_star,
        refresh.daily_refresh,
        revisions.merge_revised_games,
        other_banks.merge_banks,
        pruning.prune_unlisted_games,
        repair.repair_star,
        repair.recover_star,
        repair.compact_fact,
    ),
    "Exports": (
        exports.personal_game_bank,
        exports.games_of_person,
        exports.year_game_bank,
        exports.wide_game_export,
        changes.daily_change_export,
        pgn_files.pgn_game_export,
    ),
    "Reports": (
        star_reports.query_star,
        star_reports.star_preview,
        star_reports.popular_openings,
        star_reports.most_wins,
        star_reports.time_class_comparison,
        summaries.bank_totals_cube,
        summaries.termination_reasons,
        summaries.rating_gap_outcomes,
        estimates.approx_active_players,
        estimates.approx_rating_percentiles,
    ),
    "Audits": (
        keys.game_key_gate,
        keys.duplicate_accounting,
        keys.conflicting_copies,
        keys.legacy_key_map,
        star_audits.star_integrity,
        usernames.username_spellings,
        feeds.landing_rejects,
        feeds.feed_field_census,
        gaps.missing_game_gaps,
    ),
    "Notation": (
        tags.pgn_tag_pairs,
        tags.pgn_sql_functions,
        tags.pgn_field_mismatches,
        move_lists.normalise_moves,
        move_lists.repeated_move_lists,
        move_lists.frequent_move_runs,
        clocks.clock_usage,
        endgames.endgame_material,
    ),
    "Openings": (
        book.opening_eco_codes,
        book.classify_openings,
        statistics.opening_results,
        statistics.opening_trends,
        statistics.player_repertoires,
        tree.opening_explorer,
        novelties.opening_novelties,
    ),
    "Players": (
        records.player_lifetime_stats,
        records.head_to_head,
        records.yearly_leaderboards,
        records.players_to_track,
        activity.longest_win_streaks,
        activity.playing_sessions,
        activity.cohort_retention,
        ratings.monthly_rating_history,
        ratings.cross_platform_rating_fit,
        profiles.player_profile_upsert,
        profiles.player_profile_history,
        profiles.results_by_title,
        tournaments.tournament_standings,
    ),
    "Who played whom": (
        components.opponent_components,
        communities.player_communities,
        wins.win_graph_rank,
        wins.win_chain_distance,
        strengths.unified_elo,
        strengths.pairwise_strengths,
    ),
    "Models": (
        outcomes.predict_game_outcome,
        families.predict_opening_family,
        imputation.impute_missing_ratings,
        styles.player_style_clusters,
        repertoires.similar_repertoires,
        repertoires.recommend_openings,
        linking.link_accounts_across_sites,
        screening.suspicious_accounts,
    ),
    "Streams": (
        loading.load_feed_into_star,
        loading.stage_new_files,
        loading.keep_dimensions,
        archives.keep_archived_games,
        tallies.keep_opening_counts,
        tallies.keep_daily_activity,
        tallies.keep_player_ratings,
        monitors.watch_feed_health,
        monitors.match_mirror_copies,
        results.read_live_table,
    ),
    "Streams replayed over stored history": (
        loading.stream_l_feed_to_fact,
        loading.stream_raw_to_staging,
        loading.stream_dimension_upkeep,
        archives.stream_c_archive_upsert,
        tallies.stream_opening_counts,
        tallies.stream_daily_activity,
        tallies.stream_player_ratings,
        monitors.stream_feed_health,
        monitors.stream_mirror_match,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}

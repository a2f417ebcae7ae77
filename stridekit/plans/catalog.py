"""Every query by name, for the command line and for tests."""

from __future__ import annotations

from stridekit.plans import (
    cities,
    cleaning,
    difficulty,
    files,
    jobs,
    places,
    points,
    prediction,
    races,
    reports,
    results,
    runners,
    texts,
    versions,
)
from stridekit.streaming import deliveries, incremental
from stridekit.streaming import jobs as streams

QUERIES = {
    "clean_and_top_races": jobs.clean_and_top_races,
    "clean_race_files": cleaning.clean_race_files,
    "clean_race_files_short_times": cleaning.clean_race_files_short_times,
    "raw_result_fields": cleaning.raw_result_fields,
    "rejected_race_lines": cleaning.rejected_race_lines,
    "cleaning_summary_per_file": cleaning.cleaning_summary_per_file,
    "race_file_catalog": cleaning.race_file_catalog,
    "normalize_time_tokens": cleaning.normalize_time_tokens,
    "consolidated_results": files.consolidated_results,
    "category_time_standards": prediction.category_time_standards,
    "repeated_race_files": files.repeated_race_files,
    "cleaned_results_text": texts.cleaned_results_text,
    "points_text": texts.points_text,
    "typed_results": results.typed_results,
    "race_participation": races.race_participation,
    "race_participation_by_category": races.race_participation_by_category,
    "top_races": races.top_races,
    "top_races_by_category": races.top_races_by_category,
    "top_races_ties_keep": races.top_races_ties_keep,
    "top_performances": races.top_performances,
    "top_performances_by_category": races.top_performances_by_category,
    "top_performances_per_category": races.top_performances_per_category,
    "top_performances_ties_break": races.top_performances_ties_break,
    "top_performances_ties_keep": races.top_performances_ties_keep,
    "club_activity": races.club_activity,
    "top_clubs": races.top_clubs,
    "top_clubs_ties_keep": races.top_clubs_ties_keep,
    "club_performance": races.club_performance,
    "approx_top_clubs": races.approx_top_clubs,
    "speed_histogram": races.speed_histogram,
    "speed_histogram_exact": races.speed_histogram_exact,
    "speed_histogram_report": races.speed_histogram_report,
    "pace_histogram": races.pace_histogram,
    "race_winners": races.race_winners,
    "race_summary": races.race_summary,
    "runner_best_times": races.runner_best_times,
    "runner_race_history": races.runner_race_history,
    "category_mix_per_race": races.category_mix_per_race,
    "distance_participation_by_year": races.distance_participation_by_year,
    "city_race_calendar": races.city_race_calendar,
    "duplicate_result_lines": races.duplicate_result_lines,
    "approx_distinct_runners": races.approx_distinct_runners,
    "approx_finish_time_quantiles": races.approx_finish_time_quantiles,
    "runner_standing": prediction.runner_standing,
    "time_at_standing": prediction.time_at_standing,
    "predict_time": prediction.predict_time,
    "batch_predict_times": prediction.batch_predict_times,
    "equivalent_times_table": prediction.equivalent_times_table,
    "result_standing": prediction.result_standing,
    "finish_time_quantiles": prediction.finish_time_quantiles,
    "valid_city_rows": cities.valid_city_rows,
    "city_population": cities.city_population,
    "city_counters": cities.city_counters,
    "city_log_histogram": cities.city_log_histogram,
    "city_log_histogram_stats": cities.city_log_histogram_stats,
    "city_log_histogram_int_avg": cities.city_log_histogram_int_avg,
    "city_log_histogram_classes": cities.city_log_histogram_classes,
    "city_log_histogram_report": cities.city_log_histogram_report,
    "top_cities": cities.top_cities,
    "country_population": cities.country_population,
    "top_cities_per_country": cities.top_cities_per_country,
    "conflicting_city_populations": cities.conflicting_city_populations,
    "approx_distinct_cities": cities.approx_distinct_cities,
    "approx_population_quantiles": cities.approx_population_quantiles,
    "share_within_radius": points.share_within_radius,
    "radius_profile": points.radius_profile,
    "runner_progression": races.runner_progression,
    "race_growth": races.race_growth,
    "club_results_by_category": races.club_results_by_category,
    "entrants_at_every_level": races.entrants_at_every_level,
    "race_rank_check": races.race_rank_check,
    "race_difficulty": difficulty.race_difficulty,
    "race_city_match": places.race_city_match,
    "runner_identities": runners.runner_identities,
    "prediction_accuracy": prediction.prediction_accuracy,
    "result_corrections": versions.result_corrections,
    "results_history": versions.results_history,
    "delivery_bursts": versions.delivery_bursts,
    "publish_reports": reports.publish_reports,
    "point_neighbours": points.point_neighbours,
    "stream_monthly_deliveries": deliveries.stream_monthly_deliveries,
    "stream_personal_bests": deliveries.stream_personal_bests,
    "stream_clean_race_files": streams.stream_clean_race_files,
    "stream_race_participation": streams.stream_race_participation,
    "stream_top_races": streams.stream_top_races,
    "stream_share_within_radius": streams.stream_share_within_radius,
    "incremental_clean_upsert": incremental.incremental_clean_upsert,
}

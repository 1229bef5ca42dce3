"""Each query against its DuckDB reference SQL, on the smallest folder and on the odd rows."""

import pytest

from airshed.plans import health, ingest, jobs, profiles, quality, ranking, reports, statistics, trends
from tests.compare import duck_rows, same_rows

CASES = {
    "raw_readings_flat": (ingest.raw_readings_flat, ingest.RAW_READINGS_FLAT_SQL),
    "clean_readings": (ingest.clean_readings, ingest.CLEAN_READINGS_SQL),
    "reading_rejects": (ingest.reading_rejects, ingest.READING_REJECTS_SQL),
    "repaired_readings": (ingest.repaired_readings, ingest.REPAIRED_READINGS_SQL),
    "published_mean_revisions": (quality.published_mean_revisions, quality.PUBLISHED_MEAN_REVISIONS_SQL),
    "exports_reconciliation": (quality.exports_reconciliation, quality.EXPORTS_RECONCILIATION_SQL),
    "withdraw_export": (quality.withdraw_export, quality.WITHDRAW_EXPORT_SQL),
    "clean_locations": (ingest.clean_locations, ingest.CLEAN_LOCATIONS_SQL),
    "locations_upsert": (ingest.locations_upsert, ingest.LOCATIONS_UPSERT_SQL),
    "readings_by_year_write": (ingest.readings_by_year_write, ingest.READINGS_BY_YEAR_WRITE_SQL),
    "readings_csv_roundtrip": (ingest.readings_csv_roundtrip, ingest.CLEAN_READINGS_SQL),
    "locations_csv_roundtrip": (ingest.locations_csv_roundtrip, ingest.CLEAN_LOCATIONS_SQL),
    "weekday_profile": (profiles.weekday_profile, profiles.WEEKDAY_PROFILE_SQL),
    "month_profile": (profiles.month_profile, profiles.MONTH_PROFILE_SQL),
    "year_month_profile": (profiles.year_month_profile, profiles.YEAR_MONTH_PROFILE_SQL),
    "county_weekday_profile": (profiles.county_weekday_profile, profiles.COUNTY_WEEKDAY_PROFILE_SQL),
    "county_daily_means": (profiles.county_daily_means, profiles.COUNTY_DAILY_MEANS_SQL),
    "county_monthly_means": (profiles.county_monthly_means, profiles.COUNTY_MONTHLY_MEANS_SQL),
    "county_year_stats": (profiles.county_year_stats, profiles.COUNTY_YEAR_STATS_SQL),
    "state_month_profile": (profiles.state_month_profile, profiles.STATE_MONTH_PROFILE_SQL),
    "state_year_means": (profiles.state_year_means, profiles.STATE_YEAR_MEANS_SQL),
    "readings_in_year": (ranking.readings_in_year, ranking.READINGS_IN_YEAR_SQL),
    "readings_in_year_stored": (ingest.readings_in_year_stored, ranking.READINGS_IN_YEAR_SQL),
    "readings_named": (ranking.readings_named, ranking.READINGS_NAMED_SQL),
    "county_year_mean": (ranking.county_year_mean, ranking.COUNTY_YEAR_MEAN_SQL),
    "county_mean_order": (ranking.county_mean_order, ranking.COUNTY_MEAN_ORDER_SQL),
    "lowest_counties": (ranking.lowest_counties, ranking.LOWEST_COUNTIES_SQL),
    "highest_counties": (ranking.highest_counties, ranking.HIGHEST_COUNTIES_SQL),
    "county_extremes": (ranking.county_extremes, ranking.COUNTY_EXTREMES_SQL),
    "named_extremes": (ranking.named_extremes, ranking.NAMED_EXTREMES_SQL),
    "extremes_by_year": (ranking.extremes_by_year, ranking.EXTREMES_BY_YEAR_SQL),
    "county_rank_by_year": (ranking.county_rank_by_year, ranking.COUNTY_RANK_BY_YEAR_SQL),
    "weekly_means": (trends.weekly_means, trends.WEEKLY_MEANS_SQL),
    "weekly_means_calendar_year": (trends.weekly_means_calendar_year, trends.WEEKLY_MEANS_CALENDAR_YEAR_SQL),
    "yearly_means": (trends.yearly_means, trends.YEARLY_MEANS_SQL),
    "weekly_deltas": (trends.weekly_deltas, trends.WEEKLY_DELTAS_SQL),
    "decade_deltas": (trends.decade_deltas, trends.DECADE_DELTAS_SQL),
    "weekly_max_rise": (trends.weekly_max_rise, trends.WEEKLY_MAX_RISE_SQL),
    "weekly_max_drop": (trends.weekly_max_drop, trends.WEEKLY_MAX_DROP_SQL),
    "weekly_max_rise_text_order": (trends.weekly_max_rise_text_order, trends.WEEKLY_MAX_RISE_TEXT_ORDER_SQL),
    "weekly_max_rise_iso": (trends.weekly_max_rise_iso, trends.WEEKLY_MAX_RISE_ISO_SQL),
    "decade_max_rise": (trends.decade_max_rise, trends.DECADE_MAX_RISE_SQL),
    "decade_rise_by_calendar": (trends.decade_rise_by_calendar, trends.DECADE_RISE_BY_CALENDAR_SQL),
    "top_weekly_rise_counties": (trends.top_weekly_rise_counties, trends.TOP_WEEKLY_RISE_COUNTIES_SQL),
    "year_over_year_change": (trends.year_over_year_change, trends.YEAR_OVER_YEAR_CHANGE_SQL),
    "county_trend_slope": (trends.county_trend_slope, trends.COUNTY_TREND_SLOPE_SQL),
    "county_rolling_mean_7d": (trends.county_rolling_mean_7d, trends.COUNTY_ROLLING_MEAN_7D_SQL),
    "county_year_median": (statistics.county_year_median, statistics.COUNTY_YEAR_MEDIAN_SQL),
    "aqi_category_days": (statistics.aqi_category_days, statistics.AQI_CATEGORY_DAYS_SQL),
    "county_worst_days": (statistics.county_worst_days, statistics.COUNTY_WORST_DAYS_SQL),
    "county_exceedance_days": (statistics.county_exceedance_days, statistics.COUNTY_EXCEEDANCE_DAYS_SQL),
    "state_rank_by_year": (ranking.state_rank_by_year, ranking.STATE_RANK_BY_YEAR_SQL),
    "duplicate_readings": (quality.duplicate_readings, quality.DUPLICATE_READINGS_SQL),
    "readings_deduplicated": (quality.readings_deduplicated, quality.READINGS_DEDUPLICATED_SQL),
    "pollution_episodes": (health.pollution_episodes, health.POLLUTION_EPISODES_SQL),
    "county_design_values": (health.county_design_values, health.COUNTY_DESIGN_VALUES_SQL),
    "month_departures": (health.month_departures, health.MONTH_DEPARTURES_SQL),
    "county_report_card": (health.county_report_card, health.COUNTY_REPORT_CARD_SQL),
    "county_name_collisions": (quality.county_name_collisions, quality.COUNTY_NAME_COLLISIONS_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "file_ingest_summary": (quality.file_ingest_summary, quality.FILE_INGEST_SUMMARY_SQL),
    "county_coverage": (quality.county_coverage, quality.COUNTY_COVERAGE_SQL),
    "unknown_county_readings": (quality.unknown_county_readings, quality.UNKNOWN_COUNTY_READINGS_SQL),
    "counties_without_readings": (quality.counties_without_readings, quality.COUNTIES_WITHOUT_READINGS_SQL),
    "calendar_parts": (quality.calendar_parts, quality.CALENDAR_PARTS_SQL),
    "weekday_profile_job": (jobs.weekday_profile, profiles.WEEKDAY_PROFILE_SQL),
    "month_profile_job": (jobs.month_profile, profiles.MONTH_PROFILE_SQL),
    "named_extremes_job": (jobs.named_extremes, ranking.NAMED_EXTREMES_SQL),
    "weekly_max_rise_job": (jobs.weekly_max_rise, trends.WEEKLY_MAX_RISE_SQL),
    "decade_max_rise_job": (jobs.decade_max_rise, trends.DECADE_MAX_RISE_SQL),
    "extremes_stage_roundtrip": (reports.extremes_stage_roundtrip, ranking.EXTREMES_STAGE_SQL),
    "yearly_stage_roundtrip": (reports.yearly_stage_roundtrip, trends.YEARLY_MEANS_SQL),
    "weekly_stage_roundtrip": (reports.weekly_stage_roundtrip, trends.WEEKLY_MEANS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    found = fn(spark, tables_dir)
    rows = [tuple(r) for r in found.collect()]
    names, duck = duck_rows(tables_dir, sql)
    assert found.columns == names
    msg = same_rows(rows, duck)
    assert msg is None, msg


def test_ordered_outputs(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert [r["weekday"] for r in profiles.weekday_profile(spark, d).collect()][0] == "FRIDAY"
    assert [r["month"] for r in profiles.month_profile(spark, d).collect()][0] == "APRIL"
    low = ranking.lowest_counties(spark, d).collect()
    assert [(r["avg_aqi"], r["gisjoin"]) for r in low] == sorted((r["avg_aqi"], r["gisjoin"]) for r in low)

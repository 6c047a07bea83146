"""Runnable jobs: one function per report, each taking ``(spark, folder)``.

``folder`` holds the dataset's tables (see :mod:`blotter.sources.tables`).
A job curates the raw extracts and runs one report, returning a lazy DataFrame.
In place of the folder, every job takes opened tables: ``IncidentTables(spark,
folder, stored=path)`` reads a curated table stored earlier, and
``fmt="csv"`` reads CSV files. Jobs that must write (the curated table, text exports,
quarantine tables, streaming outputs) write under the session's shared
checkpoint folder to a new path per call.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.operators.curation import refresh_curated, write_curated
from blotter.plans import (
    calendar,
    codes,
    codetables,
    combinations,
    dayparts,
    estimates,
    forecasts,
    geocoding,
    income,
    leads,
    neighbourhoods,
    new_stations,
    quality,
    shifts,
    stations,
)
from blotter.session import new_table_path, shared_folder, stored
from blotter.sources.files import (
    read_csv,
    read_delimited_text,
    write_csv,
    write_delimited_text,
)
from blotter.sources.tables import EXTRACT_TABLES, IncidentTables, open_tables
from blotter.streaming import incidents as streams
from blotter.streaming import near_repeats

# The year the published incomes describe.
INCOME_SURVEY_YEAR = 2015


def _curated(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return open_tables(spark, folder).curated()


def curate_incidents(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Curate both extracts, store the table as Parquet and return it."""
    path = new_table_path(spark, "curated_incidents")
    write_curated(_curated(spark, folder), path)
    return spark.read.parquet(path)


def curate_csv_extracts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Curate extracts published as CSV, store the table as compressed CSV and return it."""
    source = folder if isinstance(folder, IncidentTables) else IncidentTables(spark, folder, fmt="csv")
    path = new_table_path(spark, "curated_csv")
    write_csv(source.curated(), path, compression="gzip")
    return read_csv(spark, path, schemas.CURATED_SCHEMA)


def busiest_months(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.busiest_months(_curated(spark, folder))


def busiest_months_by_number(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.busiest_months_by_number(_curated(spark, folder))


def busiest_months_by_occurrence(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.busiest_months_by_occurrence(_curated(spark, folder))


def busiest_months_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.busiest_months_by_area(_curated(spark, folder))


def monthly_incident_counts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.monthly_incident_counts(_curated(spark, folder))


def monthly_counts_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.monthly_counts_by_area(_curated(spark, folder))


def crime_part_mix_by_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.crime_part_mix_by_year(_curated(spark, folder))


def report_delay_by_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.report_delay_by_year(_curated(spark, folder))


def late_reports(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.late_reports(_curated(spark, folder))


def rolling_28_day_counts_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.rolling_28_day_counts_by_area(_curated(spark, folder))


def year_over_year_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.year_over_year_by_area(_curated(spark, folder))


def monthly_count_shifts_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return shifts.monthly_count_shifts_by_area(_curated(spark, folder))


def complete_recent_counts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return forecasts.complete_recent_counts(_curated(spark, folder))


def forecast_monthly_counts_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return forecasts.forecast_monthly_counts_by_area(_curated(spark, folder))


def weekday_hour_counts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return calendar.weekday_hour_counts(_curated(spark, folder))


# Parts of the day


def street_day_parts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return dayparts.street_day_parts(_curated(spark, folder))


def street_day_parts_by_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return dayparts.street_day_parts_by_year(_curated(spark, folder))


def day_part_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return dayparts.day_part_by_area(_curated(spark, folder))


def day_part_by_premise(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return dayparts.day_part_by_premise(_curated(spark, folder))


def firearm_share_by_day_part(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return dayparts.firearm_share_by_day_part(_curated(spark, folder))


def export_incidents_text(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Write curated incidents as '++' text lines to a new folder; return the
    lines as written."""
    path = new_table_path(spark, "incidents_text")
    write_delimited_text(_curated(spark, folder), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def street_day_parts_text(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Street day parts computed from the '++' text export, read back line by line."""
    path = new_table_path(spark, "incidents_text")
    write_delimited_text(_curated(spark, folder), path)
    return dayparts.street_day_parts_from_text(read_delimited_text(spark, path))


# Codes, victims and areas


def descent_counts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return codes.descent_counts(t.curated(), t.descent_labels())


def mocode_frequencies(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.mocode_frequencies(_curated(spark, folder))


def recurring_code_combinations(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return combinations.recurring_code_combinations(_curated(spark, folder))


def match_open_to_solved_cases(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return leads.match_open_to_solved_cases(_curated(spark, folder))


def crime_code_mentions(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.crime_code_mentions(_curated(spark, folder))


def top_crime_codes_per_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.top_crime_codes_per_area(_curated(spark, folder))


def victim_sex_by_crime(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.victim_sex_by_crime(_curated(spark, folder))


def victim_age_by_descent(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.victim_age_by_descent(_curated(spark, folder))


def arrest_share_by_area_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.arrest_share_by_area_year(_curated(spark, folder))


def firearm_incidents_by_area_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.firearm_incidents_by_area_year(_curated(spark, folder))


def area_name_conflicts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.area_name_conflicts(_curated(spark, folder))


def distinct_area_count(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.distinct_area_count(_curated(spark, folder))


def duplicate_report_numbers(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return codes.duplicate_report_numbers(_curated(spark, folder))


# Data quality


def profile_incidents(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return quality.profile_table(spark, _curated(spark, folder))


def preview_incidents(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return quality.preview(_curated(spark, folder))


def validate_raw_extracts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Count failing rows per extract and check; rows with an unreadable
    report date are written, unchanged, to a new quarantine table."""
    t = open_tables(spark, folder)
    extracts = dict(zip(EXTRACT_TABLES, t.extracts()))
    quality.write_quarantine(
        quality.unreadable_report_dates(extracts), new_table_path(spark, "quarantine")
    )
    return quality.validate_extracts(extracts, t.descent_labels())


def extract_overlap_by_month(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    older, newer = open_tables(spark, folder).extracts()
    return quality.overlap_by_month(older, newer)


def refresh_curated_incidents(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Store the older extract's curated rows, then upsert the newer extract
    into that table; returns the stored table after the refresh."""
    t = open_tables(spark, folder)
    path = new_table_path(spark, "curated_store")
    older_name, newer_name = EXTRACT_TABLES
    refresh_curated(spark, path, t.extract(older_name))
    return refresh_curated(spark, path, t.extract(newer_name))


def top_blocks_per_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.top_blocks_per_area(_curated(spark, folder))


# ZIP codes and incomes


def zip_income_amounts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return income.zip_income_amounts(open_tables(spark, folder).incomes())


def zip_income_ranking(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return income.zip_income_ranking(t.geocodes(), t.incomes())


def income_extreme_zips(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return income.income_extreme_zips(t.geocodes(), t.incomes())


def zip_coverage_gaps(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return income.zip_coverage_gaps(t.geocodes(), t.incomes())


def descent_by_income_extremes(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return income.descent_by_income_extremes(
        t.curated(), t.geocodes(), t.incomes(), t.descent_labels()
    )


def descent_by_income_extremes_once(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return income.descent_by_income_extremes_once(
        t.curated(), t.geocodes(), t.incomes(), t.descent_labels()
    )


def descent_by_income_extremes_in_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Income extremes limited to reports of 2015, the year the incomes describe."""
    t = open_tables(spark, folder)
    return income.descent_by_income_extremes(
        t.curated(), t.geocodes(), t.incomes(), t.descent_labels(), year=INCOME_SURVEY_YEAR
    )


def incidents_by_income_decile(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return income.incidents_by_income_decile(t.curated(), t.geocodes(), t.incomes())


def incidents_with_zip(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return geocoding.incidents_with_zip(t.curated(), t.geocodes())


def descent_by_zip(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return geocoding.descent_by_zip(t.curated(), t.geocodes())


def geocode_join_fanout(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return geocoding.geocode_join_fanout(t.curated(), t.geocodes())


def ungeocoded_points(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    return geocoding.ungeocoded_points(t.curated(), t.geocodes())


def geocode_every_point(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    t = open_tables(spark, folder)
    shared_folder(spark)  # the search for neighbours writes checkpoints
    return neighbourhoods.geocode_every_point(t.curated(), t.geocodes())


def near_repeat_burglaries(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    shared_folder(spark)  # counts are kept as checkpoints
    return neighbourhoods.near_repeat_burglaries(_curated(spark, folder))


def firearm_hotspots(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return neighbourhoods.firearm_hotspots(_curated(spark, folder))


# Police stations


def _with_stations(spark: SparkSession, folder: str | IncidentTables) -> tuple[DataFrame, DataFrame]:
    t = open_tables(spark, folder)
    return t.curated(), t.stations()


def incident_assigned_distance(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.incident_assigned_distance(*_with_stations(spark, folder))


def nearest_station_per_incident(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.nearest_station_per_incident(*_with_stations(spark, folder))


def incident_station_pairs(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.incident_station_pairs(*_with_stations(spark, folder))


def assigned_station_by_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.assigned_station_by_year(*_with_stations(spark, folder))


def assigned_station_by_division(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.assigned_station_by_division(*_with_stations(spark, folder))


def nearest_station_by_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.nearest_station_by_year(*_with_stations(spark, folder))


def nearest_station_by_division(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.nearest_station_by_division(*_with_stations(spark, folder))


def best_station_per_district(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return neighbourhoods.best_station_per_district(*_with_stations(spark, folder))


def place_new_stations(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return new_stations.place_new_stations(*_with_stations(spark, folder))


def incidents_near_stations(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.incidents_near_stations(*_with_stations(spark, folder))


def station_assignment_mismatch(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.station_assignment_mismatch(*_with_stations(spark, folder))


def station_catchment_comparison(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return stations.station_catchment_comparison(*_with_stations(spark, folder))


# Estimates and samples


def approx_distinct_blocks_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return estimates.approx_distinct_blocks_by_area(_curated(spark, folder))


def approx_distinct_reports_by_month(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return estimates.approx_distinct_reports_by_month(_curated(spark, folder))


def approx_median_delay_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return estimates.approx_median_delay_by_area(_curated(spark, folder))


def approx_nearest_distance_quantiles(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    nearest = stations.nearest_station_per_incident(*_with_stations(spark, folder))
    return estimates.approx_nearest_distance_quantiles(nearest)


def approx_top_mocodes(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return estimates.approx_top_mocodes(_curated(spark, folder))


def distinct_blocks_any_period(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Store a summary of each month, and answer every span of months from these."""
    summaries = stored(estimates.month_block_summaries(_curated(spark, folder)), "month_blocks")
    return estimates.distinct_blocks_any_period(summaries)


def sample_incidents_by_area(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return estimates.sample_incidents_by_area(_curated(spark, folder))


# Several outputs from one stored curated table


def _curated_once(spark: SparkSession, folder: str | IncidentTables) -> IncidentTables:
    """The tables with their curated incidents stored, so that several outputs
    read them instead of curating again."""
    t = open_tables(spark, folder)
    if t.stored is not None:
        return t
    path = new_table_path(spark, "curated_incidents")
    write_curated(t.curated(), path)
    return replace(t, stored=path)


def incident_code_tables(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Store the code tables, and the incidents without their descriptions;
    returns the code tables."""
    base = new_table_path(spark, "code_tables")
    stored = _curated_once(spark, folder).curated()
    codetables.without_descriptions(stored).write.parquet(f"{base}/incidents")
    codetables.incident_code_tables(stored).write.partitionBy("code_type").parquet(f"{base}/codes")
    columns = ["code_type", "code", "description", "incidents", "descriptions"]
    return spark.read.parquet(f"{base}/codes").select(*columns)


def incident_report_run(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Curate once, store the table, and produce the headline reports from it as
    one table: the report's name, its year, month or label, count and distance."""
    t = _curated_once(spark, folder)
    reports = {
        "busiest_months": busiest_months(spark, t),
        "street_day_parts": street_day_parts(spark, t).withColumnRenamed("day_part", "label"),
        "descent_by_income_extremes": descent_by_income_extremes(spark, t).select(
            F.col("vict_descent").alias("label"), F.col("crimes").alias("crime_total")
        ),
        "assigned_station_by_year": assigned_station_by_year(spark, t),
        "assigned_station_by_division": assigned_station_by_division(spark, t).withColumnRenamed("division", "label"),
        "nearest_station_by_year": nearest_station_by_year(spark, t),
        "nearest_station_by_division": nearest_station_by_division(spark, t).withColumnRenamed("division", "label"),
    }
    fields = {"year": "int", "month": "int", "label": "string", "crime_total": "bigint", "distance": "double"}
    rows = [
        df.select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in fields.items()],
        )
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, rows)


# Streams: one stream curates the arriving extract files into a stored table,
# and each report follows that table.


def _stream_folder(spark: SparkSession, folder: str | IncidentTables, name: str) -> str:
    """A new folder whose ``curated`` table the arriving extracts have filled."""
    base = new_table_path(spark, name)
    t = open_tables(spark, folder)
    # As a pattern, a path may be a single file; a stream's plain path must be a folder.
    sources = [t.path(f"{{{name}}}") for name in EXTRACT_TABLES]
    raw = streams.read_extract_streams(spark, sources)
    streams.curate_stream_to(raw, f"{base}/curated", f"{base}/curated_checkpoint")
    return base


def stream_curate_incidents(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Curate the extract files as a stream into a Parquet table; return it."""
    return spark.read.parquet(f"{_stream_folder(spark, folder, 'stream_curated')}/curated")


def _stream_counts(
    spark: SparkSession, folder: str | IncidentTables, name: str, build, keys: list[str], values: list[str]
) -> DataFrame:
    base = _stream_folder(spark, folder, name)
    curated = streams.follow_curated(spark, f"{base}/curated")
    streams.update_counts_to(build(curated), f"{base}/out", f"{base}/checkpoint")
    return streams.latest_values(spark, f"{base}/out", keys, values)


def stream_monthly_counts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return _stream_counts(
        spark, folder, "stream_monthly", streams.monthly_counts, ["year", "month"], ["crime_total"]
    )


def stream_street_day_parts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return _stream_counts(
        spark, folder, "stream_day_parts", streams.street_day_part_counts, ["day_part"], ["crime_total"]
    )


def stream_area_daily_counts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    return _stream_counts(
        spark, folder, "stream_area_daily", calendar.daily_counts_by_area, ["area", "day"], ["daily"]
    )


def stream_area_daily_counts_rolling(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Daily counts per area kept by the stream, with the 28-day totals they give."""
    return calendar.with_trailing_total(stream_area_daily_counts(spark, folder))


def stream_nearest_station_by_year(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    base = _stream_folder(spark, folder, "stream_nearest")
    curated = streams.follow_curated(spark, f"{base}/curated")
    stations_table = open_tables(spark, folder).stations()
    streams.nearest_candidates_to(curated, stations_table, f"{base}/out", f"{base}/checkpoint")
    return streams.nearest_report_by_year(spark, f"{base}/out")


def stream_near_repeat_alerts(spark: SparkSession, folder: str | IncidentTables) -> DataFrame:
    """Burglaries close to another one in place and time, found as extracts arrive."""
    base = _stream_folder(spark, folder, "stream_near_repeats")
    near_repeats.write_alerts_to(streams.follow_curated(spark, f"{base}/curated"), base, f"{base}/checkpoint")
    return near_repeats.current_alerts(spark, base)

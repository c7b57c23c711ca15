"""Test invariants that must hold within and across query results for any archive."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from daylume.plans.catalog import discover_archive_queries

QUERIES = discover_archive_queries()

# Each invariant is a SQL check on the query results. It must return at least one row, and every row must be true.
INVARIANTS = {
    "UVA and UVB make up the total UV": "SELECT near(uva + uvb, tuv) FROM spectral_summary",
    "the three colour shares make up one or nothing": """
        SELECT near(swr + mwr + lwr, 1) OR swr + mwr + lwr = 0 FROM spectral_summary WHERE swr IS NOT NULL""",
    "trapezoid integrals are those of the summary": """
        SELECT near(irradiance, euvb) FROM band_irradiance JOIN spectral_summary USING (file_path)
        WHERE (band, weighting, rule) = ('uvb', 'ery', 'trapezoid')""",
    "resampled irradiance is never negative or null": "SELECT ird >= 0 FROM spectrum_resample",
    "the rows of a matrix have the same columns": """
        SELECT count(DISTINCT map_keys(cells)) = 1 FROM weighted_spectrum_matrix GROUP BY folder""",
    "the families make up the whole document": """
        SELECT sum(part.entries) = max(whole.entries) FROM measurement_family_documents part
        JOIN measurement_documents_append whole USING (file_path) WHERE category = 'all' GROUP BY file_path""",
    "UVA and UVB doses make up the total dose": "SELECT near(uva_dose + uvb_dose, tuv_dose) FROM daily_uv_dose",
    "a minute measured twice counts once": """
        SELECT sum(minutes) = (SELECT count(DISTINCT (station_code, minute)) FROM spectral_minute_series)
        FROM daily_uv_dose""",
    "a later start never reaches the limit earlier": """
        SELECT coalesce(limit_minute, 'never') = max(coalesce(limit_minute, 'never'))
            OVER (PARTITION BY station_code, left(minute, 10) ORDER BY minute) FROM uv_exposure_time""",
    "no source removes or multiplies measurements": """
        SELECT count(*) = 1 AND count(season) = 1 AND count(file_path) = 1
        FROM light_environment_table FULL JOIN spectral_minute_series USING (station_code, minute)
        GROUP BY station_code, minute""",
    "episodes never touch or overlap": """
        SELECT strptime(first_datehour, '%Y-%m-%d %H') - INTERVAL 1 HOUR
            > strptime(lag(last_datehour, 1, '1970-01-01 00') OVER station, '%Y-%m-%d %H')
        FROM air_pollution_episodes WINDOW station AS (PARTITION BY station_code ORDER BY first_datehour)""",
    "the four levels make up all hours": """
        SELECT good_hours + moderate_hours + bad_hours + very_bad_hours = hours FROM air_location_rollup""",
    "both widths of slot hold the same minutes": """
        SELECT sum(if(width = 10, minutes, -minutes)) = 0 FROM weather_time_buckets GROUP BY station_code""",
    "missing and present minutes make up the day": """
        SELECT day.minutes + coalesce(sum(gap.minutes), 0) = 1440 FROM weather_daily_summary day
        LEFT JOIN weather_minute_gaps gap ON gap.station_code = day.station_code AND left(first_minute, 10) = date
        GROUP BY day.station_code, date, day.minutes""",
    "the backlog and the loaded days make up four years": """
        SELECT count(*) = 1461 FROM (
            SELECT station_code, date FROM sun_page_backlog UNION ALL
            SELECT DISTINCT station_code, date FROM sun_riseset_load WHERE left(date, 4) BETWEEN '2017' AND '2020'
        ) GROUP BY station_code""",
    "a correlation is never NaN": "SELECT coalesce(abs(correlation), 0) <= 1 + 1e-9 FROM environment_correlations",
}

# Duplicating rows in these tables, or reordering rows, must not change the results of these queries.
DUPLICATABLE_TABLES = ("weather_minutes", "air_hourly", "clear_days", "minute_cells")
UNAFFECTED_QUERIES = "air_hourly_series weather_minute_series station_hour_table minute_store_export uv_band_cross_check".split()


@pytest.fixture(scope="module")
def results(spark, archive):
    query_names = [
        name for name in QUERIES if any(name in sql for sql in INVARIANTS.values())
    ]
    with duckdb.connect() as connection, ThreadPoolExecutor(4) as pool:
        connection.sql(
            "CREATE MACRO near(a, b) AS coalesce(abs(a - b) <= 1e-9 * (1 + abs(b)), a IS NULL AND b IS NULL)"
        )
        for name, result in zip(
            query_names,
            pool.map(lambda name: QUERIES[name](spark, archive).toArrow(), query_names),
        ):
            connection.register(name, result)
        yield connection


@pytest.mark.parametrize("law", INVARIANTS)
def test_invariant_holds(results, law):
    assert set(results.sql(INVARIANTS[law]).fetchall()) == {(True,)}

"""Check query plan properties that affect performance at scale."""

import re

import pytest

from daylume.analysis import records, spectra
from daylume.archive import Archive
from daylume.operators.evaluation import ensure_parallelism
from daylume.plans.catalog import discover_archive_queries
from daylume.sources import (
    air_final,
    replies,
    sky_files,
    sun_pages,
    uv_files,
    weather_csv,
)
from daylume.sources.files import read_export_files
from daylume.sources.spectrometer import (
    measurements,
    parse_measurements,
    get_timed_spectra,
)


@pytest.fixture
def plan(capsys):
    def explain_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain_plan


@pytest.mark.parametrize(
    ("table", "parse", "costly_step"),
    [
        ("api_replies", replies.air_items, "regexp_replace(payload"),
        ("api_replies", replies.latest_air_item, "regexp_replace(payload"),
        ("api_replies", replies.uvi_items, "regexp_replace(payload"),
        ("api_replies", replies.current_forecast, "regexp_replace(payload"),
        ("export_files", air_final.parse_air_exports, "makeValid"),
        ("export_files", sky_files.parse_sky_files, "makeValid"),
        ("export_files", uv_files.parse_uv_files, "makeValid"),
        ("export_files", weather_csv.parse_weather_exports, "EUC-KR"),
        ("sun_pages", sun_pages.parse_riseset_pages, "script|style"),
        ("sun_pages", sun_pages.parse_hourly_pages, "script|style"),
        ("sun_pages", sun_pages.parse_minutely_pages, "script|style"),
    ],
)
def test_parsers_read_input_once_without_shuffling(
    spark, archive, plan, table, parse, costly_step
):
    plan_text = plan(parse(Archive(spark, archive).table(table)).accepted)
    assert plan_text.count(costly_step) == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [
        (parse_measurements, 0),
        (records.flat_records, 0),
        (records.documents, 0),
        (spectra.weighted_points, 0),
        (spectra.resampled_points, 0),
        (lambda files_df: spectra.summarize(measurements(files_df)), 1),
        (lambda files_df: spectra.build_minute_series(get_timed_spectra(files_df)), 1),
        (
            lambda files_df: spectra.build_minute_series(
                get_timed_spectra(files_df), spectra.SERIES_QUANTITIES
            ),
            2,
        ),
    ],
)
def test_spectrometer_files_are_parsed_once(spark, archive, plan, build, shuffles):
    plan_text = plan(build(Archive(spark, archive).table("spectro_files")), "formatted")
    assert plan_text.count("regexp_extract_all(content") == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == shuffles
    assert not re.search(r"\) Exchange\nInput.*(content|spectrum|_text)#", plan_text)


def test_predicate_pushdown_and_column_pruning(spark, archive, plan):
    queries = discover_archive_queries()
    assert "EqualTo(rowkey,2018-11-20 1200)" in plan(
        queries["minute_store_lookup"](spark, archive), "formatted"
    )
    assert "EqualTo(feed,forecast)" in plan(
        queries["forecast_history"](spark, archive), "formatted"
    )
    irradiance_plan = plan(
        queries["solar_irradiance_from_totals"](spark, archive), "formatted"
    )
    assert (
        "ReadSchema: struct<station_code:bigint,datetime:string,solar_radiation:string>"
        in irradiance_plan
    )


@pytest.mark.parametrize(
    ("name", "lookups"),
    [("pollution_wind_rose", 0), ("uvi_cross_check", 0), ("uv_by_zenith_and_dust", 1)],
)
def test_only_clear_days_lookup_is_broadcast(spark, archive, plan, name, lookups):
    plan_text = plan(discover_archive_queries()[name](spark, archive))
    assert plan_text.count("BroadcastExchange") == lookups
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text


def test_light_environment_shuffles_each_source_once_and_prefilters_large_sources(
    spark, archive, plan, monkeypatch
):
    monkeypatch.setattr("daylume.jobs.light.write_table", lambda df, *_: df)
    plan_text = plan(
        discover_archive_queries()["light_environment_table"](spark, archive)
    )
    # Weather, air and sky are each aggregated to a time series, then light and weather are shuffled by hour for the join.
    assert len(re.findall(r"Exchange hashpartitioning\(station_code", plan_text)) == 4
    assert plan_text.count("SortMergeJoin") == 2
    assert sorted(re.findall(r"BroadcastHashJoin \[(\w+)", plan_text)) == [
        "_word",
        "_word",
        "day_no",
    ]


def test_minute_store_shuffles_only_cells_of_conflicting_minutes(spark, archive, plan):
    plan_text = plan(discover_archive_queries()["minute_store_upsert"](spark, archive))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_text) == [
        "station_code",
        "_word",
        "_word",
    ]


def test_weighted_matrix_is_not_collected_into_single_task(spark, archive, plan):
    plan_text = plan(
        spectra.build_weighted_matrices(Archive(spark, archive).spectro_files())
    )
    assert "Window" not in plan_text and "_text" not in plan_text


def test_year_filter_prunes_files_before_reading(spark, tmp_path, plan):
    for year in (2017, 2018, 2019):
        (tmp_path / "1" / str(year)).mkdir(parents=True)
        (tmp_path / "1" / str(year) / "1_UVA_a.txt").write_text("made up")
    filtered_df = read_export_files(
        spark,
        str(tmp_path),
        "uv",
        lambda files_df: uv_files.filter_by_year_folders(files_df, [2018]),
    )
    assert filtered_df.count() == 1
    post_read_plan, pre_read_plan = plan(filtered_df).split("MapInArrow", 1)
    assert "Filter" in pre_read_plan and "Filter" not in post_read_plan


def test_reader_batch_size_is_lowered_unless_set_by_caller(spark, archive):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(conf_key, "100")
    for session in (default_session, configured_session):
        Archive(session, archive).table("api_replies")
    assert (
        default_session.conf.get(conf_key),
        configured_session.conf.get(conf_key),
    ) == ("512", "100")


def test_only_scans_with_few_splits_are_repartitioned(spark, plan):
    assert "Exchange" in plan(
        ensure_parallelism(spark.range(100, numPartitions=1), "id")
    )
    assert "Exchange" not in plan(
        ensure_parallelism(spark.range(100, numPartitions=64), "id")
    )

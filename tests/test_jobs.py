"""Run the job entry points on folders of raw files and check their output on disk. All file contents are synthetic."""

import csv
import datetime
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daylume import cli
from daylume.analysis.air import compute_rolling_means
from daylume.analysis.light import compute_daily_doses
from daylume.jobs import air, feeds, spectra, sun, tables, weather
from daylume.plans.air.queries import air_sql_table_publish
from daylume.plans.weather.queries import weather_csv_load
from daylume.sinks.compaction import compact_log
from daylume.sinks.minute_store import MinuteStore
from daylume.sinks.sql import create_scratch_table
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    at,
    make_edge_case_day_folder,
    make_unreadable,
    measurement_text,
    collect_records,
    write_parquet,
)


def write_files(root: Path, contents: dict[str, bytes | str | None]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        if content is None:
            make_unreadable(root / name)
        else:
            (root / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    return str(root)


def read_stored_rows(folder: Path) -> list[dict]:
    return [
        row
        for file in sorted(folder.glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]


def read_reject_reasons(output: Path) -> set[str]:
    return {row["reason"] for row in read_stored_rows(Path(f"{output}.rejects"))}


def run(spark, *args) -> None:
    cli.run_command(spark, cli.build_parser().parse_args(list(map(str, args))))


@pytest.fixture
def exports(tmp_path) -> Path:
    write_files(
        tmp_path / "raw_in",
        {path: content for path, *_, content in odd_rows.export_files()},
    )
    return tmp_path / "raw_in"


def test_loads_every_file_from_raw_and_packed_sources(spark, tmp_path):
    folder = make_edge_case_day_folder(tmp_path / "7" / "20180601")
    packed = str(tmp_path / "files.parquet")
    assert tables.pack_files(spark, folder, packed, "spectra").count() == 5
    expected = {
        "a.isd": True,
        "_b.isd": True,
        ".c.isd": True,
        "empty.isd": False,
        "damaged.isd": False,
    }
    for source in (folder, packed, [f"{tmp_path}/*/2018*", f"{folder}/a.isd"]):
        parsed = spectra.load_measurements(
            spark, source, str(tmp_path / "out")
        ).collect()
        assert sorted(
            (Path(row.file_path).name, row.valid) for row in parsed
        ) == sorted(expected.items())
    with pytest.raises(FileNotFoundError):
        spectra.load_measurements(
            spark, str(tmp_path / "absent"), str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    "job",
    [
        spectra.summarize_spectra,
        spectra.append_measurement_documents,
        spectra.load_minute_store,
    ],
)
def test_jobs_without_per_file_rows_write_bad_files_to_rejects(spark, tmp_path, job):
    job(
        spark,
        make_edge_case_day_folder(tmp_path / "7" / "20180601"),
        str(tmp_path / "out"),
    )
    rejects = [
        (Path(row["file_path"]).name, row["reason"])
        for row in read_stored_rows(tmp_path / "out.rejects")
    ]
    assert sorted(rejects) == [
        ("damaged.isd", "unreadable file"),
        ("empty.isd", "empty file"),
    ]


def test_exports_handle_long_and_non_ascii_folder_names(spark, tmp_path):
    folders = [
        "spectra/" + "자연광측정자료관측소" * 4,
        "spectra/" + "관측소자연광측정자료" * 4,
        "deep/" * 80 + "day",
    ]
    rows = [
        (f"{folder}/a.isd", 7, at("2018-06-01"), measurement_text())
        for folder in folders
    ]
    source = write_parquet(tmp_path / "files.parquet", rows, "spectro_files")
    report_df = spectra.export_spectral_reports(
        spark, source, str(tmp_path / "reports")
    )
    assert sorted(row.folder for row in report_df.collect()) == sorted(folders)
    spectra.export_weighted_matrices(spark, source, str(tmp_path / "matrices"))
    labels = {
        row["folder"]: row["label"]
        for row in read_stored_rows(tmp_path / "matrices.folders")
    }
    for folder in folders:
        [matrix_file] = (tmp_path / "matrices" / f"label={labels[folder]}").glob(
            "part-*"
        )
        assert len(matrix_file.read_text().splitlines()) == 4


def test_writes_one_document_per_category(spark, tmp_path):
    text = measurement_text(points=[(280, 0), (280.5, 2)], Note='say "가"')
    source = write_parquet(
        tmp_path / "files.parquet",
        [("a/b.isd", 7, at("2018-06-01"), text)],
        "spectro_files",
    )
    spectra.append_measurement_documents(
        spark, source, str(tmp_path / "out"), ["sp_ird", "results", "uv", "all"]
    )
    documents = {
        file.parent.name[9:]: json.loads(file.read_text())
        for file in (tmp_path / "out").glob("*/part-*")
    }
    assert documents["sp_ird"] == {"280.0": 0, "280.5": 2}
    assert documents["results"] == {
        "Note": 'say "가"',
        "swr": 0,
        "mwr": 0,
        "lwr": 0,
        "narr": 0,
    }
    assert (
        documents["uv"] == documents["all"]["data"]["uv"] and len(documents["uv"]) == 11
    )
    with pytest.raises(ValueError, match="unknown category 'colour'"):
        spectra.append_measurement_documents(
            spark, source, str(tmp_path / "out"), ["colour"]
        )


def test_purge_modifies_one_partition_and_compaction_and_export_preserve_data(
    spark, tmp_path
):
    def list_store_files():
        return {file for file in store.rglob("*") if file.is_file()}

    store = tmp_path / "store"
    written_at = at("2018-12-01")
    cells = [
        (7, f"2018-11-{day} 1200", "sp_ird", str(wl), "1", written_at)
        for day in (19, 20, 21)
        for wl in range(2001)
    ]
    spectra.import_minute_cells(
        spark,
        write_parquet(tmp_path / "cells.parquet", cells, "minute_cells"),
        str(store),
    )
    files_before = list_store_files()
    assert spectra.purge_store_day(spark, str(store), "2018-11-20").count() == 4002
    assert {file.parent.name for file in files_before ^ list_store_files()} == {
        "period=2018-11-20"
    }

    cells_before = collect_records(MinuteStore(spark, str(store)).cells())
    compact_log(spark, str(store), ["station_code", "rowkey"])
    assert_same_rows(MinuteStore(spark, str(store)).cells(), cells_before)
    files_before = list_store_files()
    exported = spectra.export_minute_store(
        spark, str(store), str(tmp_path / "out")
    ).collect()
    assert [len(row.spectrum) for row in exported] == [
        2001,
        2001,
    ] and list_store_files() == files_before


def test_file_loaders_report_reject_reasons(spark, tmp_path, exports):
    output = tmp_path / "out"
    make_unreadable(exports / "air" / "_damaged")
    assert air.load_air_exports(spark, str(exports / "air"), str(output)).count() == 3
    file_level_reasons = {"unreadable file", "empty file", "unexpected columns"}
    assert read_reject_reasons(output) == {
        *file_level_reasons,
        "wrong number of fields",
        "unreadable hour",
    }
    assert (
        weather.load_weather_exports(
            spark, str(exports / "weather"), str(output)
        ).count()
        == 2
    )
    assert read_reject_reasons(output) == {
        "unexpected header",
        "no lines",
        "wrong number of fields",
    }
    weather.load_sky_cover(spark, str(exports / "sky"), str(output))
    hours = [row["datehour"] for row in read_stored_rows(output)]
    assert hours == [
        "2018-11-20 00",
        "2018-11-20 12",
        "2018-11-20 12",
        "2018-11-20 13",
        "2018-12-01 00",
    ]
    assert read_reject_reasons(output) == {
        "no lines",
        "no month",
        "unreadable day or hour",
        "unreadable value",
    }


def test_migration_reads_both_schemas_and_leaves_source_unchanged(spark, tmp_path):
    log = tmp_path / "log"
    rows = [("2019-06-30", "12:00", "013", "-"), ("2019-07-01", "12:00", None, "1")]
    for name in ("site_code", "station_code"):
        write_parquet(
            log / f"{name}.parquet",
            rows,
            f"date string, time string, {name} string, tuvi string",
        )
    rows_before = read_stored_rows(log)
    feeds.migrate_uvi_log(spark, str(log), str(tmp_path / "once"))
    assert_same_rows(
        feeds.migrate_uvi_log(spark, str(tmp_path / "once"), str(tmp_path / "twice")),
        rows * 2,
    )
    with pytest.raises(ValueError, match="apart"):
        feeds.migrate_uvi_log(spark, str(log), str(tmp_path))
    assert read_stored_rows(log) == rows_before


def test_incremental_sun_load_preserves_earlier_rejects(spark, tmp_path):
    days = [datetime.date(2018, 6, day) for day in (1, 2)]
    rows = [
        (day.day, "riseset", 1, day, None, at("2018-07-01"), "<html>error</html>")
        for day in days
    ]
    pages = write_parquet(tmp_path / "pages.parquet", rows, "sun_pages")
    sql_table = create_scratch_table(spark, "sun")
    for day in ("2018-06-01", "2018-06-02", "2018-06-02"):
        sun.load_sun_times(spark, pages, sql_table, str(tmp_path / "rejects"), day, day)
    assert sorted(row["page_id"] for row in read_stored_rows(tmp_path / "rejects")) == [
        1,
        2,
    ]


def test_sun_times_csv_keeps_first_four_fields_verbatim(spark, tmp_path):
    files = {
        "a.csv": '2018-06-01,05:12,12:29,19:47\r\n2018-06-02\n" x,y",,07,extra\n',
        "year=2018/b.csv": "1,2,3,4",
    }
    folder = write_files(tmp_path / "times", files)
    output = str(tmp_path / "out")
    first = ("2018-06-01", "05:12", "12:29", "19:47")
    second = ('" x', 'y"', "", "07")
    assert_same_rows(
        sun.import_sun_times(spark, folder, output),
        [first, second, ("1", "2", "3", "4")],
    )
    assert [row["line"] for row in read_stored_rows(tmp_path / "out.rejects")] == [
        "2018-06-02"
    ]
    assert_same_rows(
        sun.convert_sun_times(spark, f"{folder}/a.csv", output, 13),
        [(13, *first), (13, *second)],
    )


def test_sun_times_csv_imports_or_rejects_every_file_and_line(spark, tmp_path):
    files = {
        "_a.csv": "\ufeffa,1,2,3\n\n",
        "_late/b.csv": "b,1,2,3\r\n",
        ".c.csv": "c,1,2,3",
        "empty.csv": "",
    }
    spark_artifacts = {"_SUCCESS": "", "_temporary/0/task/part-0.csv": "a,1,2,3"}
    folder = write_files(tmp_path / "times", files | spark_artifacts)
    imported_df = sun.import_sun_times(spark, folder, str(tmp_path / "out"))
    assert_same_rows(imported_df, [(name, "1", "2", "3") for name in "abc"])
    rejects = sorted(
        (row["reason"], row["line"])
        for row in read_stored_rows(tmp_path / "out.rejects")
    )
    assert rejects == [("empty file", None), ("fewer than four fields", "")]


def test_every_command_prints_help(capsys):
    for job in (*cli.QUERY_JOBS, *cli.WRITE_JOBS):
        with pytest.raises(SystemExit, match="0"):
            cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out

"""Helpers for comparing tables and building small inputs. All files, responses and pages built here are synthetic."""

import datetime
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daylume.plans.definitions import load_sql_definition
from daylume.sources.tables import SCHEMAS

LOCAL_TZ = datetime.timezone(datetime.timedelta(hours=9))


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS.get(schema, schema)), path)
    return str(path)


def write_archive(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write an archive with the given rows, leaving all other tables empty."""
    for name in SCHEMAS:
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), name)
    return str(folder)


def evaluate_column_function(
    spark, function, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and collect the results."""
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected: dict, data_type: str = "string") -> None:
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    arrow = result.toArrow() if isinstance(result, DataFrame) else result
    return arrow.to_pylist(maps_as_pydicts="strict")


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return collect_records(pa.table(connection.sql(statement)))


def run_reference_sql(folder: str, name: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    return run_sql(folder, load_sql_definition(name))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates. Expected rows are dicts by column name, or tuples."""
    expected = list(expected)
    actual = collect_records(actual) if isinstance(actual, DataFrame) else list(actual)
    if expected and not isinstance(expected[0], dict):
        actual = [
            tuple(row.values()) if isinstance(row, dict) else row for row in actual
        ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            got, wanted, tolerance
        ), f"{str(got)[:2000]} instead of {str(wanted)[:2000]}"


def _row_sort_key(row) -> tuple:
    values = [row[name] for name in sorted(row)] if isinstance(row, dict) else row
    exact_values = [
        _normalize_timestamp(value)
        for value in values
        if not isinstance(value, float | dict | list)
    ]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in values
    ]


def _normalize_timestamp(value):
    return value.timestamp() if isinstance(value, datetime.datetime) else value


def _is_close(got, wanted, tolerance: float) -> bool:
    if got == wanted:
        return True
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key], tolerance) for key in got
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(got, wanted)
        )
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return False


def at(local_time: str) -> datetime.datetime:
    """Parse a local ISO time into a timezone-aware datetime."""
    return datetime.datetime.fromisoformat(local_time).replace(tzinfo=LOCAL_TZ)


def measurement_text(
    time: str | None = "2018-06-01 12:00:00",
    points=((380, 1), (390, 1), (400, 1)),
    **results,
) -> str:
    """Build the contents of a measurement file from the main spectrometer."""
    timestamp_lines = (
        at(time).strftime("Date=%m/%d/%Y\nTime=%I:%M:%S %p\n") if time else ""
    )
    return (
        "[Curve Information]\n[Measurement Conditions]\nCCDTemperature=-10.5 C\nAverages=3\n[Results]\n"
        + "".join(f"{key}={value}\n" for key, value in results.items())
        + f"[General Information]\n{timestamp_lines}Data\n"
        + "".join(f"{wl}\t{ird}\n" for wl, ird in points)
    )


def make_unreadable(path: Path) -> None:
    """Create a file that even root cannot read: a symlink to the reader's own memory, which is unmapped at offset 0."""
    path.symlink_to("/proc/self/mem")


def make_edge_case_day_folder(day_dir: Path) -> str:
    """Create five files: three measurements (two with names that Spark's readers skip), one empty, one unreadable."""
    (day_dir / "_late").mkdir(parents=True)
    for minute, name in enumerate(("a.isd", "_b.isd", "_late/.c.isd")):
        (day_dir / name).write_text(
            measurement_text(f"2018-06-01 12:0{minute}:00", CCT=5000)
        )
    (day_dir / "empty.isd").touch()
    make_unreadable(day_dir / "damaged.isd")
    return str(day_dir)


def air_payload(*readings: tuple[str, str], name: str = "가나동") -> str:
    items = [
        {"dataTime": time, "pm10Value": pm10, "pm25Value": "-"}
        for time, pm10 in readings
    ]
    return json.dumps({"list": items, "parm": {"stationName": name}})


def uvi_payload(*slots: tuple[str, str | None]) -> str:
    return json.dumps(
        {
            "timeseries": [
                {"uvb_date": time, "site_code": "013", "tuvi": uvi}
                for time, uvi in slots
            ]
        }
    )


def forecast_payload(*items: tuple[str, str, str, object]) -> str:
    """Build a forecast response from (issue time, forecast time, category, value) items. Times are ``yyyyMMdd HHmm``."""
    names = ("baseDate", "baseTime", "fcstDate", "fcstTime", "category", "fcstValue")
    records = [
        dict(zip(names, (*base.split(), *fcst.split(), category, value)))
        for base, fcst, category, value in items
    ]
    return json.dumps({"response": {"body": {"items": {"item": records}}}})


def riseset_html(
    rise: str = "06시 41분", culmination: str = "12시 30분", sunset: str = "18시 05분"
) -> str:
    spans = zip(("sunrise", "culmination", "sunset"), (rise, culmination, sunset))
    return "".join(
        f'<span class="{name}-label">x</span><span class="a {name}">{text}</span>'
        for name, text in spans
    )


def position_html(*rows: Sequence[str]) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<div id="sun-height-table"><table><tbody>{body}</tbody></table></div>'


def distance_km(point: Sequence[float], other: Sequence[float]) -> float:
    (lat, lon), (other_lat, other_lon) = point, other
    lat_term, lon_term = (
        math.sin(math.radians(degrees) / 2)
        for degrees in (other_lat - lat, other_lon - lon)
    )
    haversine = (
        lat_term**2
        + math.cos(math.radians(lat)) * math.cos(math.radians(other_lat)) * lon_term**2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def reference_connected_components(edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component, omitting the smallest nodes themselves."""
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


class Stopped(Exception):
    """Simulates the process being terminated."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise :class:`Stopped` on the given call instead of running, and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped("Stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper), pytest.raises(
        Exception, match="Stopped for the test"
    ):
        yield


def sunlit_minutes(folder: str) -> list[dict]:
    """Return the rows of the reference spectral minute series with a solar zenith angle below 80 degrees."""
    zeniths = {
        (row["station_code"], row["minute"]): row
        for row in run_reference_sql(folder, "measurement_sun_position")
    }
    joined = (
        row | zeniths[row["station_code"], row["minute"]]
        for row in run_reference_sql(folder, "spectral_minute_series")
    )
    return [
        row
        for row in joined
        if row["solar_zenith"] is not None and 0 <= row["solar_zenith"] < 80
    ]

"""Test column functions on synthetic boundary, malformed and null values."""

import csv
import datetime
import math
import re
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform

from daylume.functions import (
    angles,
    arrays,
    clock,
    grades,
    markup,
    numbers,
    rowwise,
    text,
    timetext,
)
from daylume.functions.delimited import csv_fields, csv_quote
from daylume.functions.payloads import parse_json
from tests.support import (
    assert_maps,
    assert_same_rows,
    at,
    evaluate_column_function,
    table,
)

few_batches = settings(max_examples=5, deadline=None, derandomize=True, database=None)
EPOCH = datetime.datetime(1970, 1, 1)


def batches_of(strategy):
    return st.lists(strategy, min_size=100, max_size=200)


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "-1.5": -1.5,
        " .5\t": 0.5,
        "2E-06": 2e-6,
        "+7.": 7.0,
        "1e308": 1e308,
        "0" * 300 + "1": 1.0,
    }
    invalid = [
        None,
        "",
        "-",
        "NaN",
        "inf",
        "1,2",
        "1_000",
        "1.5d",
        "2f",
        "0x1p3",
        "1e309",
        "9" * 400,
        "１",
        "1\x0b",
    ]
    assert_maps(spark, numbers.to_number, valid | dict.fromkeys(invalid))
    assert_maps(spark, numbers.is_number, {"1": True, "abc": False, None: False})


@few_batches
@given(batches_of(st.text("0123456789.eE+- d", max_size=6)))
def test_to_number_matches_reference_parser(spark, texts):
    def reference_parse(raw):
        is_decimal = re.fullmatch(r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", raw)
        return float(raw) if is_decimal and math.isfinite(float(raw)) else None

    assert evaluate_column_function(spark, numbers.to_number, texts) == list(
        map(reference_parse, texts)
    )


def test_numeric_conversions(spark):
    assert_maps(
        spark,
        numbers.to_integer,
        {" +07 ": 7, "12.7": None, "1e2": None, "99999999999": None, None: None},
    )
    assert_maps(spark, numbers.whole_part, {12.7: 12, -0.9: 0, 3e9: None}, "double")
    assert_maps(
        spark,
        numbers.non_negative,
        {0.0: 0.0, -999.0: None, math.inf: None, math.nan: None},
        "double",
    )
    assert_maps(spark, numbers.joules_per_minute, {2: 120.0, None: None}, "int")
    assert_maps(spark, numbers.to_text, {13: "13", None: None}, "int")
    decimal_cases = {
        280.0: "280.0",
        199.04: "199.04",
        2.5e-5: "0.000025",
        1.5e7: "15000000.0",
    }
    assert_maps(spark, numbers.plain_decimal, decimal_cases, "double")


def test_string_and_path_helpers(spark):
    assert_maps(spark, text.trim, {" \t\r\na b\n": "a b", "\xa0a\x0c": "\xa0a\x0c"})
    assert_maps(spark, text.lines, {"a\r\nb\rc\n": ["a", "b\rc", ""]})
    assert_maps(spark, text.folder_of, {"a/b/c": "a/b", "c": ""})
    assert_maps(spark, text.file_name, {"a/b/c": "c", "c": "c"})


@few_batches
@given(
    batches_of(
        st.lists(
            st.sampled_from(
                [b"\0", b"a", b"b", b"\xff", b"\xea\xb0", b"\x80", "\ufffd".encode()]
            )
        )
    )
)
def test_decode_utf8_drops_only_undecodable_bytes(spark, chunk_lists):
    contents = [b"".join(chunks) for chunks in chunk_lists]
    decoded = evaluate_column_function(
        spark, partial(text.decode_utf8, drop_undecodable=True), contents, "binary"
    )
    assert decoded == [content.decode(errors="ignore") for content in contents]


@few_batches
@given(batches_of(st.text('a ,"', min_size=1, max_size=10)))
def test_csv_fields_matches_stdlib_reader(spark, lines):
    assert evaluate_column_function(spark, csv_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]
    assert evaluate_column_function(
        spark, lambda field: csv_fields(csv_quote(field)), lines
    ) == [[line] for line in lines]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (timetext.year, {"2018-02-30": 2018, "2018.02.03": None, None: None}),
        (timetext.month, {"2018-02-30": 2, "2018": None}),
        (timetext.day, {"2018-02-30": 30}),
        (timetext.month_text, {"2018-02-30": "02"}),
        (timetext.hour, {"07:05": 7, "07": 7}),
        (timetext.minute, {"07:05": 5, "07": None}),
        (timetext.date_part, {"2018-02-03 07:05": "2018-02-03"}),
        (timetext.time_part, {"2018-02-03 07:05": "07:05", "2018-02-03": None}),
        (timetext.hour_of_datetime, {"2018-02-03 07:05": 7, "2018-02-03 23": 23}),
        (timetext.year_month, {"2018-02-03": "2018-02", "x": ""}),
        (timetext.drop_seconds, {"2018-02-03 07:05:59": "2018-02-03 07:05"}),
        (
            partial(timetext.clock_slot, width=10),
            {"07:09": "07:00", "07:59": "07:50", "07:60": None},
        ),
        (
            partial(timetext.clock_slot, width=30),
            {"07:29": "07:00", "07:30": "07:30", "07": None},
        ),
        (
            clock.korean_clock,
            {
                "05시 12분": "05:12",
                "24시 00분": None,
                "5시 12분": None,
                "05시 12분\n": None,
            },
        ),
        (clock.punctuate_datehour, {"2018139925": "2018-13-99 25"}),
        (grades.season_of_date, {"2018-03-01": 0, "2018-12-31 23": 3, "x": None}),
        (
            angles.dms_to_degrees,
            {
                "-12 30 0": -11.5,
                "1\t0  36.0": 1.01,
                "1.5 0 0": None,
                "1 2": None,
                "1 2 .": None,
            },
        ),
        (
            partial(angles.dms_to_degrees, signed=True),
            {"-12 30 0": -12.5, "-0 30 0": -0.5, "12 30 0": 12.5},
        ),
    ],
)
def test_parses_date_time_and_angle_strings(spark, function, expected):
    assert_maps(spark, function, expected)


@few_batches
@given(
    batches_of(
        st.datetimes(datetime.datetime(1000, 1, 1), datetime.datetime(9998, 1, 1))
    )
)
def test_timestamp_parsing_and_formatting_round_trip(spark, timestamps):
    formatted = [f"{ts:%Y-%m-%d %H:%M:%S}" for ts in timestamps]
    epoch_seconds = [(ts - EPOCH) // datetime.timedelta(seconds=1) for ts in timestamps]
    assert (
        evaluate_column_function(spark, clock.parse_second, formatted) == epoch_seconds
    )
    assert (
        evaluate_column_function(spark, clock.format_second, epoch_seconds, "bigint")
        == formatted
    )
    compact = [f"{ts:%Y%m%d%H%M}" for ts in timestamps]
    minutes = evaluate_column_function(
        spark, lambda raw: clock.format_minute(clock.parse_compact_minute(raw)), compact
    )
    assert minutes == [value[:16] for value in formatted]


def test_timestamp_parsing_rejects_malformed_and_invalid_values(spark):
    invalid = [
        "2019-02-29 00:00",
        "2018-01-01 24:00",
        "2018-1-01 00:00",
        "2018-01-01 00:00\n",
        "2018-01-01T00:00",
        None,
    ]
    valid = {
        minute: minute
        for minute in ("2020-02-29 23:59", "2018-03-11 02:30", "1969-12-31 23:59")
    }
    assert_maps(
        spark,
        lambda raw: clock.format_minute(clock.parse_minute(raw)),
        valid | dict.fromkeys(invalid),
    )
    twelve_hour_cases = {
        "1/2/2018 12:00:01 AM": "2018-01-02 00:00:01",
        "12/12/2018 12:12:12 PM": "2018-12-12 12:12:12",
        "01/02/2018 01:12:00 PM": "2018-01-02 13:12:00",
        **dict.fromkeys(
            [
                "1/2/2018 0:00:00 AM",
                "1/2/2018 13:00:00 PM",
                "1/2/2018 1:00:00 pm",
                "13/2/2018 1:00:00 PM",
            ]
        ),
    }
    assert_maps(
        spark,
        lambda raw: clock.format_second(clock.parse_twelve_hour_time(raw)),
        twelve_hour_cases,
    )


def test_hour_24_rolls_over_to_next_day(spark):
    compact = {
        "2018123124": "2019-01-01 00",
        "2020022824": "2020-02-29 00",
        "2018010125": None,
        "2019022924": None,
    }
    assert_maps(
        spark,
        lambda raw: clock.format_datehour(clock.parse_compact_hour(raw, allow_24=True)),
        compact,
    )
    assert_maps(spark, clock.parse_compact_hour, {"2018123124": None})
    formatted = {"2018-04-30 24:00": "2018-05-01 00", "2018-04-30 23:60": None}
    assert_maps(
        spark,
        lambda raw: clock.format_datehour(clock.parse_hour_ending(raw)),
        formatted,
    )


def test_timezone_conversion_and_last_issue_hour(spark):
    instant = at("2019-01-01 01:59:59.999")
    for to_minute, expected in (
        (clock.local_minute, "2019-01-01 01:59"),
        (clock.utc_minute, "2018-12-31 16:59"),
    ):
        assert evaluate_column_function(
            spark,
            lambda raw: clock.format_minute(to_minute(raw)),
            [instant],
            "timestamp",
        ) == [expected]
    assert_maps(
        spark,
        clock.last_issue_hour,
        {0: -1, 1: -1, 2: 2, 4: 2, 22: 20, 23: 23},
        "bigint",
    )


def test_seasons_and_grades(spark):
    seasons = evaluate_column_function(spark, grades.season, [*range(14), None], "int")
    assert seasons == [3, 3, 3, 0, 0, 0, 1, 1, 1, 2, 2, 2, 3, -1, None]
    assert_maps(
        spark,
        partial(grades.on_listed_day, days=["2018-04-19"]),
        {"2018-04-19": 1, "2018-04-20": 0, None: 0},
    )
    values = [-999.0, 30.0, 30.1, 80.0, 150.0, 150.1, math.nan, None]
    for classify, expected in (
        (grades.particulate_grade, [1, 1, 2, 2, 3, 0, None, None]),
        (grades.particulate_level, [None, 1, 2, 2, 3, 4, None, None]),
    ):
        assert (
            evaluate_column_function(
                spark, partial(classify, limits=grades.PM10_LIMITS), values, "double"
            )
            == expected
        )
    bearings = {0.0: "N", 22.4: "N", 22.5: "NE", 337.5: "N", 360.0: "N", 180.0: "S"}
    assert_maps(
        spark, lambda bearing: grades.wind_sector(bearing, lit(0.5)), bearings, "double"
    )


def test_row_statistics_propagate_nulls_except_count(spark):
    df = table(spark, [(1, 4.0), (2, None)], "a int, b double")
    statistics = (
        rowwise.row_count,
        rowwise.row_sum,
        rowwise.row_mean,
        rowwise.row_max,
        rowwise.row_min,
    )
    two_column_stats_df = df.select(
        *(statistic(df.a, df.b) for statistic in statistics)
    )
    assert_same_rows(
        two_column_stats_df.collect(),
        [(2, 5.0, 2.5, 4.0, 1.0), (1, None, None, None, None)],
    )
    one_column_stats_df = df.select(*(statistic(df.a) for statistic in statistics))
    assert_same_rows(
        one_column_stats_df.collect(),
        [(1, 1.0, 1.0, 1.0, 1.0), (1, 2.0, 2.0, 2.0, 2.0)],
    )


@few_batches
@given(
    batches_of(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 99)), max_size=8))
)
def test_last_wins_deduplicates_keys_like_dict(spark, entry_lists):
    deduped = evaluate_column_function(
        spark,
        partial(arrays.last_wins, key="k"),
        entry_lists,
        "array<struct<k:int,v:int>>",
    )
    assert [list(map(tuple, entries)) for entries in deduped] == [
        list(dict(entries).items()) for entries in entry_lists
    ]


def test_parse_json_rejects_malformed_input_and_preserves_number_literals(spark):
    valid = {
        '{"a": [{"v": 1.50}, {"v" : 1e2}, {"v":-0}, {"v": 0.0001}]}': [
            "1.50",
            "1e2",
            "-0",
            "0.0001",
        ],
        r'{"a": [{"v": "x\":1.50,"}, {"v": ":1.50,"}, {"v": "가"}, {}]}': [
            'x":1.50,',
            ":1.50,",
            "가",
            None,
        ],
        '{"a": [3, {"v": 2.10}, null]}': [None, "2.10", None],
        '{"a": [{"v": 1, "v": 2}]} \n': ["2"],
        '{"a": [3, {"v": 1, "v": 2}]}': [None, "2"],
        '{"a": [], "a": [[], {"v": "~"}, {"v": true}, {"v": {"w": "x"}}]}': [
            None,
            "~",
            "true",
            '{"w":"x"}',
        ],
        r'{"a": ["{\"v\": 1}", {"v": "\"\\"}]}': [None, '"\\'],
        '{"a": [{"v"' + " " * 500 + ": 1.50}]}": ["1.50"],
    }
    invalid = [
        '{"a": [{"v": 1}]',
        '{"a": []} x',
        '{"a": []}}',
        '{"a": []}{}',
        "{'a': []}",
        '{"a": [{"v": 01}]}',
    ]
    invalid += [
        '{"a": [{"v": NaN}]}',
        '{"a": [{"v": tru}, {}]}',
        '{"a": [{},]}',
        '[{"a": []}]',
        '{"a": ""}',
        "",
        None,
    ]
    suffixes = [
        ',"x":1',
        ',"complete":true} <html>junk',
        ",1",
        '],"seal":1}',
        '],"x":[1',
        '],"values":[{"a": []}',
    ]
    invalid += [
        prefix + suffix for prefix in ('{"a": []}', '{"a": [3]}') for suffix in suffixes
    ]
    parse = partial(parse_json, schema="struct<a array<struct<v string>>>")
    assert_maps(
        spark, lambda payload: parse(payload)["a"]["v"], valid | dict.fromkeys(invalid)
    )


def test_span_text_requires_exact_class_match(spark):
    pages = {
        '<span class="sunrise-label">a</span><span id=x class="b sunrise c">b</span><span class=sunrise>c</span>': "b",
        '<span data-class="sunrise" title=" class=sunrise >">a</span><SPAN CLASS=\'sunrise\'><b>b</b></SPAN>': "b",
        '<!-- <span class="sunrise">a</span> --><span class=sunrise>b</span>': "b",
        '<div class="sunrise">a</div><span class="Sunrise">b</span>': "",
        "<span " + "never closed " * 20_000 + '<span class="sunrise">b</span>': "b",
    }
    assert_maps(
        spark,
        lambda html: markup.span_text(markup.strip_hidden_markup(html), "sunrise"),
        pages,
    )


def test_table_body_is_scoped_to_element_id(spark):
    def extract_cells(html):
        return transform(
            markup.table_rows(markup.table_body(html, "t")), markup.row_cells
        )

    other_table = "<table><tbody><tr><td>x</td></tr></tbody></table>"
    long_body = "<tr><td>1</td></tr>" * 20_000
    pages = {
        f'{other_table}<div id="t"><div></div><table><tbody class=a><tr id=r><td a=">"> 1 <td>2<tr></table></div>{other_table}': [
            ["1", "2"],
            [],
        ],
        f'<div id="t"><p>nothing</p></div><div>{other_table}</div>': None,
        '<div id="t"><table><tbody><tr><td>12 30 4': None,
        f'<div id="t2">{other_table}</div>': None,
        f"<table id='t'><thead><tr><th>h</th></tr></thead><tbody>{long_body}</tbody></table>": [
            ["1"]
        ]
        * 20_000,
    }
    assert_maps(spark, extract_cells, pages)

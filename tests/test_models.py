"""Validate the models against NumPy reference implementations and held-out data."""

import datetime
import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth, expr, sqrt, when

from daylume.archive import Archive
from daylume.functions import clock
from daylume.jobs import learning
from daylume.models import anomalies, clear_days, daylight_shapes, pm25, uv_index
from daylume.models.linear import fit_least_squares
from daylume.plans.learning import queries
from daylume.sources.air_final import AIR_MEASURES
from daylume.sources.spectrometer import get_timed_spectra
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    measurement_text,
    collect_records,
    sunlit_minutes,
    table,
)

VECTOR_SCHEMA = "file_path string, vector array<double>"


@pytest.fixture(scope="module")
def vectors(archive) -> dict[str, np.ndarray]:
    points_by_file = defaultdict(dict)
    for row in run_reference_sql(archive, "spectrum_resample"):
        if row["wl"] >= 380:
            points_by_file[row["file_path"]][row["wl"]] = row["ird"]
    complete = {
        path: points for path, points in points_by_file.items() if len(points) == 81
    }
    return {
        path: np.array([ird for _, ird in sorted(points.items())])
        for path, points in complete.items()
    }


def quality(model_dir) -> dict:
    return json.loads((model_dir / "quality.json").read_text())


def test_uvi_model_matches_least_squares_fit_on_training_rows(spark, tmp_path, archive):
    rows = [
        row
        for row in sunlit_minutes(archive)
        if all((row[name] or 0) > 0 for name in ("uvi", "illum", "cct"))
    ]
    design = np.log(
        [
            [
                math.e,
                row["illum"],
                row["cct"],
                math.cos(math.radians(row["solar_zenith"])),
            ]
            for row in rows
        ]
    )
    uvi = np.array([row["uvi"] for row in rows])
    held_out = np.array(
        [(row["station_code"] + int(row["minute"][8:10])) % 4 == 0 for row in rows]
    )
    predicted = np.exp(
        design @ np.linalg.lstsq(design[~held_out], np.log(uvi[~held_out]))[0]
    )
    keys = [(row["station_code"], row["minute"]) for row in rows]
    expected = [
        (*key, *values)
        for key, *values in zip(
            keys, held_out.tolist(), uvi.tolist(), predicted.tolist()
        )
    ]
    assert_same_rows(
        learning.train_uvi_model(spark, archive, str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    assert quality(tmp_path)["rmse"] == pytest.approx(
        np.sqrt(np.mean((predicted - uvi)[held_out] ** 2))
    )
    scored = {
        row[:2]: row.predicted_uvi
        for row in learning.score_uvi(spark, archive, str(tmp_path)).collect()
    }
    assert [scored[key] for key in keys] == pytest.approx(predicted)


@pytest.mark.parametrize("second", ["2 * x + 0.1", "0.3D", "IF(x < 2, x * x, NULL)"])
def test_rank_deficient_fit_returns_none(spark, second):
    df = spark.range(9).selectExpr("id / 1 AS x").withColumn("z", expr(second)).dropna()
    assert fit_least_squares(df, {"x": col("x"), "z": col("z")}, sqrt("x")) is None


def test_shape_clusters_are_compact_and_stable(spark, tmp_path, archive, vectors):
    shapes = {
        path: vector / vector.sum()
        for path, vector in vectors.items()
        if vector.sum() > 0
    }
    rows = learning.train_daylight_types(spark, archive, str(tmp_path)).collect()
    assert sorted(row.file_path for row in rows) == sorted(shapes)
    points = np.array([shapes[row.file_path] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert [row.members for row in rows] == np.bincount(labels)[labels].tolist()
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        np.sum(assigned_distances**2) <= np.sum((points - points.mean(axis=0)) ** 2) / 2
    )
    scored = dict(
        learning.score_daylight_types(spark, archive, str(tmp_path)).collect()
    )
    assert [scored[row.file_path] for row in rows] == distances.argmin(axis=1).tolist()


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_clustering_ignores_brightness_and_separates_rare_shapes(
    spark, tmp_path, distinct
):
    samples = [(0, 0.1 * (i + 1)) for i in range(300)] + [
        (shape, 0.7) for shape in range(distinct)
    ]
    rows = [
        (str(shape), [level * (1 + wl * shape / 7) for wl in range(81)])
        for shape, level in samples
    ]
    clustered_df = daylight_shapes.cluster_shapes(
        table(spark, rows, VECTOR_SCHEMA), str(tmp_path)
    )
    assignments = {row[:2] for row in clustered_df.collect()}
    assert len(assignments) == distinct and {
        cluster for _, cluster in assignments
    } == set(range(distinct))


def test_principal_components_match_covariance_eigenvectors(spark, archive, vectors):
    points = np.array(list(vectors.values()))
    variances, axes = np.linalg.eigh(np.cov(points.T))
    expected = []
    for component in (1, 2, 3):
        variance = variances[-component]
        axis = axes[:, -component]
        loadings = axis * np.sign(axis[np.abs(axis).argmax()])
        for wl, mean, loading in zip(range(380, 781, 5), points.mean(axis=0), loadings):
            expected.append(
                (component, wl, mean, variance, variance / variances.sum(), loading)
            )
    assert_same_rows(
        queries.spectral_principal_components(spark, archive), expected, tolerance=1e-6
    )
    assert daylight_shapes.compute_principal_components(
        table(spark, [("a", [0.1] * 81)] * 3, VECTOR_SCHEMA)
    ).isEmpty()


def test_clear_day_model_ranks_held_out_days_without_label_leakage(
    spark, tmp_path, data_dir
):
    archive_path = str(data_dir / "sf0.1")
    rows = learning.train_clear_day_classifier(
        spark, archive_path, str(tmp_path)
    ).collect()
    positives, negatives = (
        np.array([r.score for r in rows if r.held_out and r.clean_day == label])
        for label in (1, 0)
    )
    auc = np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
    assert min(len(positives), len(negatives)) >= 10 and auc >= 0.85
    assert quality(tmp_path)["auc"] == pytest.approx(auc, abs=0.01)
    scores = [(row.station_code, row.date, row.score) for row in rows]
    assert_same_rows(
        learning.score_clear_days(spark, archive_path, str(tmp_path)), scores
    )

    archive = Archive(spark, archive_path)
    train_labels_df = archive.table("clear_days").filter(
        dayofmonth("clear_date") % 4 != 0
    )
    weather_df = archive.weather_minutes(clear_days.MEASURES)
    retrained_df = clear_days.train_clear_day_model(
        weather_df, train_labels_df, str(tmp_path)
    )
    assert_same_rows(retrained_df.select("station_code", "date", "score"), scores)


def test_pm25_model_beats_fixed_ratio_baseline_without_test_leakage(
    spark, tmp_path, archive
):
    rows = collect_records(
        learning.train_pm25_imputation(spark, archive, str(tmp_path))
    )
    pm10_by_hour = {
        (row["station_code"], row["datehour"]): row["pm10"]
        for row in run_reference_sql(archive, "air_hourly_series")
    }
    assert len(rows) == sum(pm10 is not None for pm10 in pm10_by_hour.values())
    assert all(0 <= row["predicted_pm25"] < math.inf for row in rows)
    by_role = defaultdict(list)
    for row in rows:
        assert row["role"] == (
            "fill"
            if row["pm25"] is None
            else "train" if int(row["datehour"][8:10]) % 4 else "test"
        )
        by_role[row["role"]].append(
            (
                pm10_by_hour[row["station_code"], row["datehour"]],
                row["pm25"],
                row["predicted_pm25"],
            )
        )
    (train_pm10, train_pm25, _), (pm10, actual, predicted) = (
        np.array(by_role[role]).T for role in ("train", "test")
    )
    baseline = pm10 * train_pm25.sum() / train_pm10.sum()
    errors = [
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, baseline)
    ]
    assert errors[0] < errors[1]
    assert [
        quality(tmp_path)[name] for name in ("rmse", "fixed_share_rmse")
    ] == pytest.approx(errors)

    is_test_day = (
        dayofmonth(clock.calendar_date(clock.floor_div(col("hour_no"), 24))) % 4 == 0
    )
    series_df = Archive(spark, archive).air_hours(AIR_MEASURES)
    corrupted_df = series_df.withColumn(
        "pm25", col("pm25") + when(is_test_day, 500).otherwise(0)
    )
    retrained_df = pm25.train_pm25_model(corrupted_df, str(tmp_path)).select(
        "station_code", "datehour", "predicted_pm25"
    )
    assert_same_rows(
        retrained_df,
        [(r["station_code"], r["datehour"], r["predicted_pm25"]) for r in rows],
        tolerance=1e-6,
    )


def test_uvi_model_recovers_power_law_ignoring_invalid_and_held_out_rows(
    spark, tmp_path
):
    rng = random.Random(6)
    samples = [
        (rng.uniform(1e3, 1e5), rng.uniform(4e3, 8e3), rng.uniform(0, 79))
        for _ in range(40)
    ]
    true_uvi = [
        1e-6 * illum * cct**0.5 * math.cos(math.radians(zenith)) ** 1.4
        for illum, cct, zenith in samples
    ]
    # Minute 0 is on the first of a month, so every fourth station is held out. Their UV index is tripled.
    rows = [
        (code, 0, uvi * (3 if code % 4 == 3 else 1), *samples[code])
        for code, uvi in enumerate(true_uvi)
    ]
    invalid_rows = [
        (90, 0, 0, 1, 1, 1),
        (91, 0, 1, None, 1, 1),
        (92, 0, 1, 1, -1, 1),
        (93, 0, 1, 1, 1, 80),
    ]
    schema = "station_code bigint, minute_no bigint, uvi double, illum double, cct double, solar_zenith double"
    predicted_df = uv_index.train_visible_model(
        table(spark, rows + invalid_rows, schema), str(tmp_path)
    )
    assert_same_rows(
        predicted_df.select("station_code", "predicted_uvi"), enumerate(true_uvi)
    )
    underdetermined_df = uv_index.train_visible_model(
        table(spark, rows[:4], schema), str(tmp_path)
    )
    assert [row.predicted_uvi for row in underdetermined_df.collect()] == [None] * 4


def test_first_component_of_two_spectra_aligns_with_their_difference(spark):
    rows = [("a", [1.0] * 81), ("b", [1.0] * 80 + [-1.0])]
    components_df = daylight_shapes.compute_principal_components(
        table(spark, rows, VECTOR_SCHEMA)
    )
    assert_same_rows(
        components_df.filter("component = 1 AND wl = 780"),
        [(1, 780, 0.0, 2.0, 1.0, 1.0)],
    )
    axes = np.array([row.loading for row in sorted(components_df.collect())]).reshape(
        3, 81
    )
    assert axes @ axes.T == pytest.approx(np.eye(3))


@pytest.mark.parametrize("listed", [range(0, 28, 3), []])
def test_clear_day_model_scores_synthetic_days_with_missing_measures(
    spark, tmp_path, listed
):
    def generate_minutes(day, count=120):
        sun_factor = 1 if day % 3 == 0 else 0.3
        for offset in range(count):
            sunshine = None if day == 1 else 60 * offset * sun_factor
            humidity = None if day % 2 else 50
            yield 1, day * 1440 + 600 + offset, 0.03 * offset * sun_factor, sunshine, humidity

    rows = [
        *(row for day in range(28) for row in generate_minutes(day)),
        *generate_minutes(28, count=119),
    ]
    schema = "station_code bigint, minute_no bigint, " + ", ".join(
        f"{name} double" for name in clear_days.MEASURES
    )
    labels_df = table(
        spark, [(datetime.date(1970, 1, 1 + day),) for day in listed], "clear_days"
    )
    scored = clear_days.train_clear_day_model(
        table(spark, rows, schema), labels_df, str(tmp_path)
    ).collect()
    assert len(scored) == 28 and all(0 <= row.score <= 1 for row in scored)
    assert all((row.score > 0.5) == (row.clean_day == 1) for row in scored)


def test_pm25_model_handles_synthetic_hours_with_missing_gases(spark, tmp_path):
    rng = random.Random(8)
    samples = [
        (rng.uniform(10, 200), rng.choice([None, 0.2, 0.5, 1.1])) for _ in range(400)
    ]
    rows = [
        (1, hour, None, co, 0.03, None, pm10, pm10 * 0.6 * (co or 0.6))
        for hour, (pm10, co) in enumerate(samples)
    ]
    edge_cases = [
        (2, 0, None, None, None, None, None, 5),
        (3, 0, 9, 0, None, 9, 0, None),
    ]
    schema = "station_code bigint, hour_no bigint, " + ", ".join(
        f"{name} double" for name in AIR_MEASURES
    )

    def fit_predict(hourly_rows):
        return pm25.train_pm25_model(
            table(spark, hourly_rows, schema), str(tmp_path)
        ).collect()

    predicted = fit_predict(rows + edge_cases)
    assert len(predicted) == 401 and all(
        0 <= row.predicted_pm25 < math.inf for row in predicted
    )
    assert quality(tmp_path)["rmse"] < 0.1 < quality(tmp_path)["fixed_share_rmse"]
    assert [row.predicted_pm25 for row in fit_predict(rows[:1])] == [
        pytest.approx(rows[0][-1])
    ]
    assert [(row.role, row.predicted_pm25) for row in fit_predict(edge_cases)] == [
        ("fill", None)
    ]


def test_injected_faults_are_flagged_and_classified(spark, tmp_path):
    rng = random.Random(1)
    faults = {
        "spike": lambda wl: 8 if wl == 500 else 1,
        "shading": lambda wl: 0.03,
        "glare": lambda wl: 30,
        "drift": lambda wl: (wl / 550) ** 2,
        "dark": lambda wl: 0,
    }

    def make_file_row(name, minute, factor):
        # At the lower of the two solar elevations, light is 100x weaker and bluer. This must not be flagged.
        level, slope = ((1, 0), (0.01, -2))[minute % 2]
        level *= rng.uniform(0.6, 1.4)
        points = [
            (wl, level * (wl / 550) ** slope * factor(wl) * rng.gauss(1, 0.01))
            for wl in range(300, 800, 5)
        ]
        return name, 1, None, measurement_text(f"2018-06-01 12:{minute:02}:00", points)

    files = [
        make_file_row(f"fine-{minute}", minute, lambda wl: 1) for minute in range(60)
    ]
    files += [make_file_row(name, 0, factor) for name, factor in faults.items()]
    features_df = anomalies.spectrum_features(
        get_timed_spectra(table(spark, files, "spectro_files"))
    )
    sunlit_df = features_df.withColumn(
        "solar_zenith", 25.0 + 60 * (col("minute_no") % 2)
    )
    flagged_df = anomalies.detect_anomalies(sunlit_df, str(tmp_path)).filter("flagged")
    assert {row.file_path: row.fault for row in flagged_df.collect()} == {
        name: name for name in faults
    }


def test_archive_anomaly_rate_is_low(spark, archive):
    rows = queries.spectral_anomaly_detection(spark, archive).collect()
    assert len(rows) == sum(
        row["timed"] and row["has_points"]
        for row in run_reference_sql(archive, "measurements")
    )
    assert 0 < sum(row.flagged for row in rows) < 0.1 * len(rows)

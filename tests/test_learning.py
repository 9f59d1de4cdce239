"""Tests for the ML models: accuracy on held-out batches and behaviour on small or edge-case inputs."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from leafstack.plans.learning import (
    anomalies,
    biomass,
    forests,
    maturity,
    monitoring,
    outlook,
    quality,
    retraining,
    yields,
)
from leafstack.streaming.scoring import quality_grading_stream
from tests.building import (
    append_input_file,
    at,
    make_dataframe,
    make_arrow_table,
    values,
)


def held_out(predictions):
    pdf = predictions.toArrow().to_pandas()
    test_flags = pdf.groupby("batch_id").is_test.agg(["min", "max"])
    assert (test_flags["min"] == test_flags["max"]).all() and 0.18 <= test_flags[
        "min"
    ].mean() <= 0.22
    return pdf[~pdf.is_test], pdf[pdf.is_test]


def test_yield_model_beats_mean_baseline_and_is_reused_for_scoring(
    spark, samples, output
):
    data_dir = str(samples / "sf0.1")
    train, test = held_out(
        yields.yield_model_training(spark, data_dir, output_dir=output.folder)
    )
    rmse = math.sqrt(((test.predicted_yield_g - test.yield_g) ** 2).mean())
    assert rmse <= 0.9 * math.sqrt(((train.yield_g.mean() - test.yield_g) ** 2).mean())
    report = output.latest_report(yields.MODEL)
    assert (report["test"]["rows"], report["test"]["rmse"]) == pytest.approx(
        (len(test), rmse)
    )
    assert (report["rows_fitted"], report["settings"]["numTrees"]) == (len(train), 100)
    assert [
        len(folds) for folds in report["validation_loss_by_depth_and_fold"].values()
    ] == [3, 3]
    assert sum(report["feature_importances"].values()) == pytest.approx(1)

    scores = yields.yield_scoring_by_zone(
        spark, data_dir, output_dir=output.folder
    ).toPandas()
    assert (
        scores.confidence.between(0.5, 0.95).all()
        and scores.predicted_yield_g.nunique() > 10
    )
    assert scores.predicted_yield_g.between(
        train.yield_g.min(), train.yield_g.max()
    ).all()
    assert set(values(output.table("yield_predictions").read(), "model_version")) == {
        report["model_version"]
    }


def test_quality_model_meets_f1_threshold_and_streaming_matches_batch(
    spark, samples, output
):
    data_dir = str(samples / "sf0.1")
    _, test = held_out(
        quality.quality_model_training(spark, data_dir, output_dir=output.folder)
    )
    confusion = pd.crosstab(test.quality_grade, test.predicted_grade).to_numpy()
    f1 = (2 * np.diag(confusion) / (confusion.sum(0) + confusion.sum(1))).mean()
    report = output.latest_report(quality.MODEL_NAME)
    assert report["macro_f1"] == pytest.approx(f1) and f1 >= 0.5

    streamed = (
        quality_grading_stream(spark, data_dir, model_path=report["model_path"])
        .toArrow()
        .to_pandas()
    )
    joined = test.merge(streamed, on="record_id")
    assert (
        len(joined) == len(test)
        and (joined.predicted_grade == joined.predicted_quality_grade).all()
    )


@pytest.mark.parametrize(
    ("job", "share"),
    [(maturity.days_to_harvest_training, 0.5), (maturity.harvest_sequence_model, 0.7)],
)
def test_days_to_harvest_models_beat_mean_baseline(spark, samples, job, share):
    train, test = held_out(job(spark, str(samples / "sf0.1")))
    assert (test.predicted_days >= 0).all()
    baseline_mae = (train.days_to_harvest.mean() - test.days_to_harvest).abs().mean()
    assert (
        test.predicted_days - test.days_to_harvest
    ).abs().mean() <= share * baseline_mae


def test_held_out_batches_do_not_leak_into_training(spark, output):
    def train(examples):
        return forests.train_regression(
            output, "model", examples, ["x"], "y", "guess", [2, 3]
        )[0]

    first = train(
        spark.range(600).selectExpr(
            "string(id % 60) AS batch_id", "id % 60 AS x", "x * x AS y"
        )
    )
    second = train(
        first.selectExpr(
            "batch_id", "if(is_test, -1000, x) AS x", "if(is_test, 1e9, y) AS y"
        )
    )
    assert (
        values(first.where("is_test"), "batch_id")
        == values(second.where("is_test"), "batch_id")
        != []
    )
    assert values(first.where("NOT is_test"), "guess") == pytest.approx(
        values(second.where("NOT is_test"), "guess")
    )


def test_single_batch_with_null_features_produces_predictions(spark, data, output):
    telemetry = [
        {"batch_id": "B", "zone_id": "Z3", "event_ts": at(days=-day)}
        for day in range(3)
    ]
    append_input_file(data, "telemetry", [*telemetry, {}])
    append_input_file(
        data,
        "harvests",
        [
            {"batch_id": "B", "actual_yield_g": 0.7, "quality_score": 80},
            {"actual_yield_g": 9},
        ],
    )
    date_range = {"start_date": at(days=-1).date(), "end_date": at(days=-1).date()}
    trained = yields.yield_model_training(
        spark, str(data), output_dir=output.folder, depths=[2], **date_range
    )
    assert values(trained, "temp_mean", "predicted_yield_g") == [
        (None, pytest.approx(0.7))
    ]
    scored = yields.yield_scoring_by_zone(spark, str(data), output_dir=output.folder)
    assert values(scored, "temp_mean", "predicted_yield_g") == [(0, pytest.approx(0.7))]
    graded = quality.quality_model_training(spark, str(data), balance=True, depths=[2])
    assert values(graded, "predicted_grade") == ["PREMIUM"] * 3


def test_training_error_lists_missing_columns(spark, data):
    append_input_file(
        data,
        "telemetry",
        make_arrow_table("telemetry", [{}]).drop_columns("air_humidity"),
    )
    with pytest.raises(ValueError, match="air_humidity"):
        yields.yield_model_training(spark, str(data))


def test_balancing_oversamples_each_grade_to_majority_class_size(
    as_if_large, data, output
):
    sizes = {"PREMIUM": 2, "STANDARD": 2501, "REJECT": 700}
    scores = {"PREMIUM": 80, "STANDARD": 60, "REJECT": 59.9}
    append_input_file(
        data,
        "telemetry",
        [{"batch_id": grade} for grade, size in sizes.items() for _ in range(size)]
        + [{}],
    )
    append_input_file(
        data,
        "harvests",
        [{"batch_id": grade, "quality_score": score} for grade, score in scores.items()]
        + [{}],
    )
    sampled = quality.quality_class_balancing(
        as_if_large, str(data), output_dir=output.folder
    ).toPandas()
    for grade, rows in sampled.groupby("quality_grade"):
        assert (len(rows), rows.copies.sum()) == (sizes[grade], 2501) and np.ptp(
            rows.copies
        ) <= 1
        assert rows.class_weight.tolist() == pytest.approx(
            [3203 / (3 * sizes[grade])] * len(rows)
        )
    assert quality.compute_class_sizes(
        output.table("balanced_quality_set").read()
    ) == dict.fromkeys(sizes, 2501)


def test_biomass_forecast_backtest_beats_naive_baseline(spark, samples):
    data_dir = samples / "sf0.01"
    forecasts = biomass.biomass_rollforward_forecast(
        spark, str(data_dir), as_of=datetime(2026, 2, 12)
    ).collect()
    telemetry = pd.read_parquet(data_dir / "telemetry.parquet").query(
        "data_integrity_flag == 0"
    )
    actual = (
        telemetry.groupby(["batch_id", telemetry.event_ts.dt.date])
        .fresh_biomass_est.max()
        .dropna()
    )
    errors = [
        (abs(row.daily_biomass_g[6] - actual[key]), abs(row.biomass_g - actual[key]))
        for row in forecasts
        if row.days_remaining >= 7
        and (key := (row.batch_id, row.weighed_at.date() + timedelta(days=7))) in actual
    ]
    model_mae, baseline_mae = np.mean(errors, axis=0)
    assert len(errors) >= 10 and model_mae < 0.2 * baseline_mae


def test_biomass_forecast_stops_at_target_or_after_45_days(spark, data):
    def make_batch(batch_id, age_days, plateau, ended_days_ago=0):
        return [
            {
                "batch_id": batch_id,
                "sensor_hardware_id": batch_id,
                "event_ts": at(days=day - age_days - ended_days_ago),
                "days_since_planting": None if day % 5 == 1 else day,
                "fresh_biomass_est": plateau / (1 + math.exp(4 - day / 4)),
            }
            for day in range(age_days + 1)
        ]

    active_rows = (
        make_batch("young", 10, 60)
        + make_batch("stunted", 20, 30)
        + make_batch("heavy", 30, 70)
    )
    append_input_file(
        data,
        "telemetry",
        active_rows
        + make_batch("cut", 40, 55, ended_days_ago=10)
        + [{"batch_id": "unweighed"}],
    )
    forecasts = biomass.biomass_rollforward_forecast(spark, str(data))
    expected = [
        ("heavy", "READY", 0),
        ("stunted", "OUT_OF_REACH", 45),
        ("young", "ON_TRACK", pytest.approx(13, abs=1)),
    ]
    assert values(forecasts, "batch_id", "status", "days_remaining") == expected


def test_detects_multivariate_outlier_with_individually_normal_values(spark, data):
    rng = np.random.default_rng(0)
    temp_zscores = rng.normal(size=400)
    climate = np.column_stack(
        [24 + 2 * temp_zscores, 65 - 8 * temp_zscores + rng.normal(size=400)]
    )
    climate[77] = (26, 73)
    readings = [
        {
            "event_ts": at(minutes=minute),
            "sensor_type": sensor_type,
            "reading_value": value,
        }
        for minute, pair in enumerate(climate)
        for sensor_type, value in zip(("temperature", "humidity"), pair, strict=True)
    ]
    partial_readings = [
        {"event_ts": at(minutes=400), "reading_value": 26},
        {"event_ts": at(minutes=401)},
    ]
    append_input_file(
        data,
        "sensor_readings",
        [*readings, *partial_readings, {"zone_id": "Z9", "reading_value": 85}],
    )

    scored = (
        anomalies.learned_anomaly_scores(spark, str(data))
        .orderBy("zone_id", "minute_start")
        .toPandas()
    )
    assert len(scored) == 403 and scored.severity.between(0, 100).all()
    assert (
        scored.anomaly_score.idxmax() == 77
        and scored.is_anomaly[77]
        and scored.is_anomaly.sum() <= 3
    )
    centred = climate - climate.mean(axis=0)
    inverse_cov = np.linalg.inv(np.cov(climate.T, bias=True) + np.diag([0.1, 0.5]) ** 2)
    mahalanobis_distances = np.sqrt(
        np.einsum("ni,ij,nj->n", centred, inverse_cov, centred)
    )
    assert scored.anomaly_score.tolist() == pytest.approx(
        [*mahalanobis_distances, 1, 0, 0], rel=0.05, abs=0.1
    )


def test_sustained_fault_remains_anomalous(spark, data):
    levels = [
        *np.random.default_rng(0).uniform(870, 930, 60),
        *np.linspace(2200, 2400, 40),
    ]
    readings = [
        {"event_ts": at(minutes=n), "sensor_type": "co2", "reading_value": ppm}
        for n, ppm in enumerate(levels)
    ]
    append_input_file(data, "sensor_readings", readings)
    flagged = anomalies.learned_anomaly_scores(spark, str(data)).where("is_anomaly")
    assert values(flagged, "minute_start", "leading_measure") == [
        (at(minutes=n), "co2") for n in range(60, 100)
    ]
    assert values(flagged.where("is_alert"), "minute_start") == [
        at(minutes=98),
        at(minutes=99),
    ]


def test_gradual_drift_after_constant_readings_is_not_anomalous(spark, data):
    temps = [*np.full(120, 24.0), *np.linspace(24, 25.5, 80), 31]
    append_input_file(
        data,
        "sensor_readings",
        [
            {"event_ts": at(minutes=n), "reading_value": temp}
            for n, temp in enumerate(temps)
        ],
    )
    flagged = anomalies.learned_anomaly_scores(spark, str(data)).where("is_anomaly")
    assert values(flagged, "minute_start") == [at(minutes=200)]


def test_yield_error_metrics_match_hand_computed_values(spark):
    pairs = [(45, 42), (50, 48), (38, 41), (3, 0)]
    predictions = [
        {"prediction_id": n, "batch_id": f"B{n}", "prediction_value": p}
        for n, (p, _) in enumerate(pairs)
    ]
    harvests = [
        {"batch_id": f"B{n}", "actual_yield_g": actual}
        for n, (_, actual) in enumerate(pairs)
    ]
    duplicated_predictions = make_dataframe(spark, "ml_predictions", predictions * 2)
    errors = monitoring.compute_yield_errors(
        duplicated_predictions, make_dataframe(spark, "harvests", harvests)
    )
    expected = (4, 2.75, 1.25, 100 * (3 / 42 + 2 / 48 + 3 / 41) / 3, 100, False)
    assert values(
        errors, "pairs", "mae", "bias", "mape_pct", "within_15_pct", "drifted"
    ) == [pytest.approx(expected)]


def test_day_night_cycle_is_normal_and_noisy_zone_does_not_suppress_other_zone_alerts(
    spark, data
):
    rng = np.random.default_rng(0)
    is_daytime = (np.arange(1440) < 960)[:, None]
    climate = np.where(is_daytime, [25, 60, 300], [18, 75, 0]) + rng.normal(
        size=(1440, 3)
    ) * [0.3, 1, 3]
    climate[1200, 2] = 300
    readings = [
        {
            "zone_id": "Z1",
            "event_ts": at(minutes=minute),
            "sensor_type": sensor_type,
            "reading_value": value,
        }
        for minute, row in enumerate(climate)
        for sensor_type, value in zip(
            ("temperature", "humidity", "light"), row, strict=True
        )
    ]
    noisy_rows = [
        {
            "zone_id": "Z2",
            "event_ts": at(minutes=n),
            "reading_value": 20 + 900 * (n < 60),
        }
        for n in range(300)
    ]
    append_input_file(data, "chamber_readings", readings + noisy_rows)
    scored = anomalies.chamber_anomaly_scores(spark, str(data)).where("zone_id = 'Z1'")
    scored = scored.orderBy("minute_start").toPandas()
    assert (
        scored.is_anomaly.mean() < 0.02
        and scored.anomaly_score.idxmax() == 1200
        and scored.is_alert[1200]
    )


def test_promotion_requires_min_r2_and_drift_triggers_retraining(spark, data, output):
    def run_cycle(**settings):
        run = retraining.weekly_retraining_cycle
        return run(
            spark, str(data), output_dir=output.folder, depths=[2], trees=5, **settings
        )

    high_flags = {f"B{i:02}": i % 2 for i in range(30)}
    conditions = [
        dict.fromkeys(retraining.CONDITION_FEATURES, 20 + 5 * is_high) | {"batch_id": b}
        for b, is_high in high_flags.items()
    ]
    append_input_file(data, "telemetry", [*conditions, {"batch_id": "old"}])
    append_input_file(
        data,
        "harvests",
        [
            {"batch_id": batch_id, "actual_yield_g": 30 + 20 * is_high}
            for batch_id, is_high in high_flags.items()
        ],
    )
    append_input_file(
        data,
        "harvests",
        [{"batch_id": "old", "actual_yield_g": 1, "harvested_at": at(days=-365)}],
    )
    assert run_cycle(only_on_drift=True).count() == 0

    output.report(retraining.DRIFT_REPORT, {"drifted": ["air_humidity"]})
    batches = run_cycle(only_on_drift=True)
    assert values(batches.where("is_test"), "batch_id", "promoted") == [
        (f"B{n}", True) for n in range(24, 30)
    ]
    assert values(batches.groupBy("fold").count(), "fold", "count") == [
        (None, 6),
        (1, 8),
        (2, 8),
        (3, 8),
    ]
    promoted_version = forests.current_version(output, yields.MODEL)
    run_cycle(least_r2=1.0)
    assert forests.current_version(output, yields.MODEL) == promoted_version
    run_cycle()
    registry = output.table("model_registry").read()
    assert values(registry, "status") == [
        "ARCHIVED",
        "PROMOTED",
        "PROMOTED",
        "REJECTED",
    ]
    assert values(registry.where("status = 'ARCHIVED'"), "model_version") == [
        promoted_version
    ]


def test_grade_outlook_has_no_target_leakage(spark, data, output):
    ages = {"A": 6, "B": 7, "C": 28, "D": None}
    append_input_file(
        data,
        "telemetry",
        [
            {"batch_id": batch_id, "days_since_planting": age}
            for batch_id, age in ages.items()
        ]
        + [{}],
    )
    append_input_file(data, "harvests", [{"batch_id": "C", "quality_score": 80}])
    result = outlook.batch_grade_outlook(
        spark, str(data), output_dir=output.folder, trees=3
    )
    expected = [
        (None, None),
        ("germination", None),
        ("harvest_ready", "PREMIUM"),
        ("vegetative", None),
    ]
    assert values(result, "age_stage", "quality_grade") == expected
    assert values(
        output.table("batch_classifications").read(), "confidence"
    ) == pytest.approx([1 / 3] * 4)


def test_grade_probabilities_beat_class_prior_baseline(spark, samples):
    result = (
        outlook.batch_grade_outlook(spark, str(samples / "sf0.1"))
        .toPandas()
        .dropna(subset="quality_grade")
    )
    probabilities = result[list(quality.PROBABILITY_COLUMNS)].to_numpy()
    one_hot_labels = result.quality_grade.to_numpy()[:, None] == list(
        quality.PROBABILITY_COLUMNS.values()
    )
    assert (
        probabilities.sum(axis=1) == pytest.approx(1)
        and (probabilities.max(axis=1) == result.confidence).all()
    )
    assert ((probabilities - one_hot_labels) ** 2).mean() <= 0.7 * one_hot_labels.var(
        axis=0
    ).mean()

"""Tests that evaluate the models on holdout data and synthetic data with known ground truth."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from linepulse.models.activity_clusters import cluster_line_days
from linepulse.models.forecast import forecast_hourly_output
from linepulse.models.line_anomalies import score_line_hours
from linepulse.models.reject_risk import RejectRiskModel, build_unit_examples
from linepulse.models.stop_warning import StopWarningModel, build_stop_examples
from linepulse.models.yield_causes import CAUSES, explain_poor_days
from linepulse.plans import predictions
from linepulse.plans.common_sql import (
    IN_BAND,
    IS_PACK,
    IS_UNIT,
    IS_WEIGHING,
    TIME_ORDER,
    utc_date,
    utc_floor,
)
from linepulse.plans.process_sql import TRACED_CONDITIONS
from tests.builders import (
    make_archive_df,
    at,
    make_event,
    make_pack_event,
    collect_sorted,
    unit,
)
from tests.comparison import assert_matches_sql, run_sql

HOLDOUT_PREDICATE = f"edge_ingest_time >= TIMESTAMPTZ '{predictions.TRAINING_END}'"
KNOWN_LINE_PREDICATE = "tenant_id IS NOT NULL AND line_id IS NOT NULL"


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def make_oil_event(ingest_time, value):
    return make_event(ingest_time, metric="OIL_TEMP", value_num=value, dev_eui="oil")


def make_fryer_event(ingest_time, is_running):
    return make_event(
        ingest_time,
        metric="RUNNING",
        device_type="FRYER",
        value_bool=is_running,
        dev_eui="fryer",
    )


# Scale calibration shifts after the training period average out only in the larger dataset.
@pytest.mark.parametrize(
    ("size", "calibration_error"), [("sf0.01", 0.1), ("sf0.1", 0.05)]
)
def test_reject_risk_auc_and_calibration_on_holdout(
    spark, samples, size, calibration_error
):
    data_dir = str(samples / size)
    scored_df = predictions.reject_risk_model(spark, data_dir)
    examples_sql = f"""
        SELECT arrival_seq, NOT {IN_BAND} AS rejected FROM canonical_events
        WHERE {IS_UNIT} AND value_num IS NOT NULL AND {HOLDOUT_PREDICATE}"""
    assert_matches_sql(scored_df.drop("risk"), examples_sql, data_dir)

    scored_pdf = scored_df.toPandas()
    with_oil_pdf = scored_pdf.merge(
        run_sql(TRACED_CONDITIONS, data_dir).to_pandas().dropna(subset="oil_temp")
    )
    assert scored_pdf["risk"].between(0, 1).all()
    assert area_under_roc(with_oil_pdf["risk"], with_oil_pdf["rejected"]) >= 0.7
    assert with_oil_pdf["risk"].mean() == pytest.approx(
        with_oil_pdf["rejected"].mean(), abs=calibration_error
    )


def test_saved_reject_model_has_no_target_leakage(spark, tmp_path):
    rng, events = random.Random(5), []
    for minute in range(0, 2880, 5):
        oil_temp = rng.gauss(174, 6)
        events += [
            make_oil_event(at(minute), oil_temp),
            unit(at(minute + 1), rng.gauss(14 - 0.08 * (oil_temp - 174), 0.3)),
        ]
    events.append(unit(at(days=9), math.nan, line_id=None, dev_eui="unknown"))
    original_df = make_archive_df(spark, events)
    is_holdout_weight = (col("metric") == "WEIGHT") & (
        col("edge_ingest_time") >= at(days=1)
    )
    altered_df = original_df.withColumn(
        "value_num", when(is_holdout_weight, 99.0).otherwise(col("value_num"))
    )

    risks = []
    for name, events_df in {"honest": original_df, "altered": altered_df}.items():
        examples_df = build_unit_examples(events_df)
        RejectRiskModel.train(examples_df, at(days=1)).save(str(tmp_path / name))
        scored_df = RejectRiskModel.load(spark, str(tmp_path / name)).score(examples_df)
        risks.append(
            [risk for _, risk in collect_sorted(scored_df, "arrival_seq", "risk")]
        )
    assert risks[0] == pytest.approx(risks[1])
    assert all(0 <= risk <= 1 for risk in risks[0])


def test_stop_warning_auc_and_calibration_on_holdout(spark, data_dir):
    scored_df = predictions.machine_stop_early_warning(spark, data_dir)
    examples_sql = f"""
        SELECT arrival_seq, dev_eui,
            NOT lead(value_bool) OVER (PARTITION BY dev_eui ORDER BY {TIME_ORDER}) AS stops
        FROM canonical_events WHERE metric = 'RUNNING' AND value_bool IS NOT NULL
        QUALIFY value_bool AND stops IS NOT NULL AND {HOLDOUT_PREDICATE}"""
    assert_matches_sql(scored_df.drop("risk"), examples_sql, data_dir)

    scored_pdf = scored_df.toPandas()
    assert scored_pdf["risk"].between(0, 1).all()
    assert area_under_roc(scored_pdf["risk"], scored_pdf["stops"]) >= 0.6
    assert scored_pdf["risk"].mean() == pytest.approx(
        scored_pdf["stops"].mean(), abs=0.05
    )


def test_saved_stop_model_predicts_shift_end_without_lookahead(spark, tmp_path):
    status_events = [
        make_fryer_event(at(hours=hour), hour % 24 < 8) for hour in range(6 * 24)
    ]
    later_oil_events = [
        make_oil_event(at(days=day, hours=7), 200.0) for day in range(6)
    ]
    unseen_device_events = [
        {**make_fryer_event(at(days=5), True), "dev_eui": "new", "line_id": None}
    ] * 2
    examples_df = build_stop_examples(
        make_archive_df(spark, status_events + later_oil_events + unseen_device_events)
    )
    assert examples_df.where("oil IS NOT NULL").isEmpty()

    StopWarningModel.train(examples_df, at(days=5)).save(str(tmp_path / "model"))
    model = StopWarningModel.load(spark, str(tmp_path / "model"))
    scored_df = model.score(examples_df.where(col("edge_ingest_time") >= at(days=5)))
    *low_risk_rows, (risk, stops) = collect_sorted(scored_df, "risk", "stops")
    assert stops and risk > 0.5
    assert len(low_risk_rows) == 8 and all(
        0 < risk < 0.2 and not stops for risk, stops in low_risk_rows
    )


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    day_expr = f"TIMESTAMPTZ '{predictions.FORECAST_DAY}'"
    hour_expr = utc_floor("hour", "edge_ingest_time")
    hourly_sql = f"""
        WITH packs AS (
            SELECT * FROM canonical_events WHERE {IS_PACK} AND isfinite(value_num) AND {KNOWN_LINE_PREDICATE})
        SELECT tenant_id, line_id, hour_start,
            coalesce(sum(value_num) FILTER ({hour_expr} = hour_start), 0) AS actual_weight,
            sum(value_num) FILTER (edge_ingest_time < {day_expr}) / 144 AS flat
        FROM (SELECT *, {day_expr} + to_hours(unnest(range(24))) AS hour_start FROM packs)
        GROUP BY ALL HAVING flat IS NOT NULL"""
    forecast_df = predictions.production_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_weight"),
        f"SELECT * EXCLUDE (flat) FROM ({hourly_sql})",
        data_dir,
    )

    [baseline_error] = run_sql(
        f"SELECT sum(abs(flat - actual_weight)) FROM ({hourly_sql})", data_dir
    )[0].to_pylist()
    assert (
        forecast_df.selectExpr("sum(abs(forecast_weight - actual_weight))").first()[0]
        <= 0.9 * baseline_error
    )


def test_forecast_repeats_daily_pattern_without_lookahead(spark):
    history = [
        make_pack_event(at(days=day, hours=8), 100.0)
        for day in (-3, -2, -1)
        for _ in range(2)
    ]
    edge_cases = [
        make_pack_event(at(days=-1), math.nan),
        make_pack_event(at(days=-1), -5.0, line_id="negative"),
    ]
    holdout_events = [
        make_pack_event(at(hours=9), 7.0),
        make_pack_event(at(hours=9), 7.0, line_id="new"),
        make_pack_event(at(days=1, hours=9), 1.0),
    ]
    forecast_df = forecast_hourly_output(
        make_archive_df(spark, history + edge_cases + holdout_events), at(0)
    )
    nonzero_df = forecast_df.where("actual_weight <> 0 OR forecast_weight <> 0")
    assert forecast_df.count() == 48
    assert collect_sorted(
        nonzero_df, "hour_start", "actual_weight", "forecast_weight"
    ) == [
        (at(hours=8), 0.0, pytest.approx(200.0)),
        (at(hours=9), 7.0, 0.0),
    ]


def test_day_clusters_are_compact_and_converged(spark, data_dir):
    hourly_share_exprs = ", ".join(
        f"avg((hour(timezone('UTC', edge_ingest_time)) = {hour})::INT)"
        for hour in range(24)
    )
    profiles_sql = f"""
        SELECT tenant_id, line_id, {utc_date("edge_ingest_time")} AS kpi_date,
            count(*) AS weighings,
            [{hourly_share_exprs}] AS profile
        FROM canonical_events WHERE {IS_WEIGHING} AND {KNOWN_LINE_PREDICATE}
        GROUP BY ALL HAVING weighings >= 20"""
    clusters_pdf = predictions.line_day_clusters(spark, data_dir).toPandas()
    days_pdf = clusters_pdf.merge(
        run_sql(profiles_sql, data_dir).to_pandas(), how="outer"
    )
    assert len(days_pdf) == len(clusters_pdf) and set(days_pdf["cluster_id"]) <= {
        0,
        1,
        2,
        3,
    }

    profiles = np.stack(days_pdf["profile"])
    cluster_ids = days_pdf["cluster_id"].to_numpy()
    centroids = {
        cluster: profiles[cluster_ids == cluster].mean(axis=0)
        for cluster in set(cluster_ids)
    }
    assigned_distances = np.linalg.norm(
        profiles - np.stack([centroids[cluster] for cluster in cluster_ids]), axis=1
    )
    nearest_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert days_pdf["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(nearest_distances)
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_shift_patterns_than_clusters(spark):
    hour_by_line = {"early": 6, "also-early": 6, "late": 18, None: 12}
    events = [
        unit(at(hours=hour), None, line_id=line) for line, hour in hour_by_line.items()
    ] * 20
    low_volume_events = [make_pack_event(at(0), math.nan, line_id="quiet")] * 19
    clusters_df = cluster_line_days(make_archive_df(spark, events + low_volume_events))
    cluster_by_line = dict(collect_sorted(clusters_df, "line_id", "cluster_id"))
    assert (
        cluster_by_line["early"]
        == cluster_by_line["also-early"]
        != cluster_by_line["late"]
    )
    assert collect_sorted(clusters_df, "distance") == [0.0] * 3


def test_detects_multivariate_anomaly_in_individually_normal_signals(spark):
    rng, events = random.Random(6), []
    for hour in range(200):
        is_running = hour % 24 < 16
        oil_temp = 174 if is_running and hour != 100 else 140
        events += [
            make_fryer_event(at(hours=hour), is_running),
            make_oil_event(at(hours=hour), rng.gauss(oil_temp, 2)),
        ]
        if hour % 3:
            humidity = 6553.5 if hour == 50 else rng.gauss(50, 3)
            events.append(
                make_event(
                    at(hours=hour),
                    process="ENV",
                    humidity=humidity,
                    temperature=math.nan,
                )
            )
    events += [unit(at(0), 14.0, line_id="one-hour"), unit(at(0), 14.0, line_id=None)]
    scored_df = score_line_hours(make_archive_df(spark, events))
    assert (
        scored_df.where(
            "anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)"
        ).count()
        == 201
    )
    [faulty_sensor, cold_oil] = collect_sorted(
        scored_df.where("is_anomaly"), "hour_start", "leading_signal"
    )
    assert faulty_sensor == (at(hours=50), "humidity")
    assert cold_oil in [(at(hours=100), "oil_temp"), (at(hours=100), "running_share")]


def test_anomaly_rate_is_low_on_sample_data(spark, data_dir):
    scored_pdf = predictions.line_anomaly_scores(spark, data_dir).toPandas()
    assert np.isfinite(scored_pdf["anomaly_score"]).all()
    assert 0 < scored_pdf["is_anomaly"].mean() < 0.05


def test_injected_root_causes_rank_first(spark):
    rng, events = random.Random(7), []
    injected_causes = {
        2: "oil_temperature",
        4: "scale_shift",
        6: "machine_stop",
        7: "misreading",
    }
    for step in range(8 * 96):
        ingest_time, cause = at(15 * step), injected_causes.get(step // 96)
        oil_temp = rng.gauss(186 if cause == "oil_temperature" else 174, 2)
        is_stopped = cause == "machine_stop" and step % 2 == 0
        weight = (
            rng.gauss(14, 0.2)
            - 0.08 * (oil_temp - 174)
            + (cause == "scale_shift")
            - 1.2 * is_stopped
        )
        is_misread = cause == "misreading" and step % 4 == 0
        reading = rng.choice([math.nan, 2 * weight]) if is_misread else weight
        events += [
            make_oil_event(ingest_time, oil_temp),
            make_fryer_event(ingest_time, not is_stopped),
            unit(ingest_time, reading),
            unit(ingest_time, None),
        ]
    ranked_causes = collect_sorted(
        explain_poor_days(make_archive_df(spark, events)),
        "cause_rank",
        "kpi_date",
        "cause",
    )
    assert len(ranked_causes) == len(injected_causes) * len(CAUSES)
    assert ranked_causes[: len(injected_causes)] == [
        (1, at(days=day).date(), cause) for day, cause in injected_causes.items()
    ]


def test_every_low_yield_day_in_sample_data_has_a_root_cause(spark, data_dir):
    low_yield_days_sql = f"""
        SELECT tenant_id, line_id, {utc_date("edge_ingest_time")} AS kpi_date,
            count(value_num) AS units, count(*) FILTER (NOT {IN_BAND}) AS rejects
        FROM canonical_events WHERE {IS_UNIT} AND {KNOWN_LINE_PREDICATE}
        GROUP BY ALL HAVING units >= 20 AND 10 * rejects > units"""
    top_causes_df = (
        predictions.yield_drop_causes(spark, data_dir).where("cause_rank = 1").cache()
    )
    assert_matches_sql(
        top_causes_df.select("tenant_id", "line_id", "kpi_date", "units", "rejects"),
        low_yield_days_sql,
        data_dir,
    )
    assert (
        top_causes_df.selectExpr("sum(rejects_explained) / sum(rejects)").first()[0]
        > 0.5
    )
    top_causes_df.unpersist()

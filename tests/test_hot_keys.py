"""Tests for ordered queries on a small edge-case archive with hot keys split into many blocks."""

import math
import random

import pytest

from linepulse.plans import kpis, kpis_sql, process, process_sql
from linepulse.sources.datasets import dataset_path
from tests.builders import make_archive_df, at, make_event
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    kpis.running_kpis: kpis_sql.RUNNING_KPIS,
    kpis.late_data_kpi_impact: kpis_sql.GRACE_PERIOD_IMPACT,
    process.weight_smoothing_chart: process_sql.SMOOTHED_WEIGHTS,
    process.weight_change_points: process_sql.WEIGHT_SEGMENTS,
    process.output_per_machine_run: process_sql.OUTPUT_PER_INTERVAL,
    process.weighings_with_conditions: process_sql.TRACED_CONDITIONS,
    process.line_daily_scorecard: process_sql.DAILY_SCORECARD,
}

EVENT_TYPES = [
    *[("QC", "UNIT_SCALE", "WEIGHT")] * 4,
    ("PACK", "PACK_SCALE", "WEIGHT"),
    ("ENV", "ENV_SENSOR", "TEMP"),
    ("FRY", "FRYER_OIL", "OIL_TEMP"),
    ("FRY", "FRYER", "RUNNING"),
]


def make_edge_case_event(rng, index):
    process_step, device_type, metric = rng.choice(EVENT_TYPES)
    ingest_time = at(index // 5 * 15 - rng.choice([0] * 12 + [90, 2000]))
    value = rng.gauss(14 + index // 300 % 2, 0.3)
    return make_event(
        ingest_time,
        event_time=rng.choice(
            [None, at(days=-9000), *[ingest_time + (at(rng.random()) - at(0))] * 8]
        ),
        line_id=rng.choice(["L1"] * 8 + ["L2", None]),
        dev_eui=f"{device_type}-{rng.choice([0] * 12 + list(range(1, 5)))}",
        device_name=rng.choice([device_type, device_type, "", None]),
        process=process_step,
        device_type=device_type,
        metric=metric,
        value_num=rng.choice(
            [value] * 150 + [None, math.nan, math.inf, -value, 2 * value]
        ),
        value_bool=rng.choice([True, True, False, None]),
        f_cnt=rng.choice([index, index, 2**31 - 1, -(2**31), None]),
        temperature=rng.choice([17.0, 18.0, 33.0, 40.0, math.nan]),
        humidity=rng.choice([rng.uniform(20, 80), None]),
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(4)
    events = [make_edge_case_event(rng, index) for index in range(1200)]
    duplicates = [events[500]] * 100
    path = str(tmp_path_factory.mktemp("odd"))
    make_archive_df(spark, events + duplicates).write.parquet(
        dataset_path(path, "canonical_events")
    )
    return path


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_splitting_hot_keys_preserves_results(spark, odd_dir, tiny_blocks, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)

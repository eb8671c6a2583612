"""Physical plans: filters reach the scan, no Python row UDFs, no single-task step over user rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedscope.plans import experiments, kpis
from feedscope.sources.tables import read_feed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_experiment_window_reaches_the_scan(spark, base):
    p = plan_of(experiments.user_ctr(spark, base))
    assert "GreaterThanOrEqual(event_time," in p and "LessThan(event_time," in p
    assert "BroadcastHashJoin" in p


@pytest.mark.parametrize(
    "job",
    [
        kpis.kpi_changes,
        experiments.welch_ttest,
        experiments.mann_whitney,
        experiments.ctr_midranks,
        experiments.poisson_bootstrap,
        experiments.ctr_histogram,
    ],
)
def test_no_python_udf_and_no_single_partition_exchange(spark, base, job):
    df = job(spark, base)
    df.collect()
    # The executed tree after the run, with adaptive execution's final plan.
    p = plan_of(df)
    assert "Exchange" in p
    for bad in ("BatchEvalPython", "ArrowEvalPython", "Exchange SinglePartition"):
        assert bad not in p, bad


def test_unit_table_meets_experiments_map_side(spark, base):
    df = experiments.user_ctr(spark, base)
    p = plan_of(df)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_unit_table_pre_aggregates_when_experiments_are_large(spark, base, monkeypatch):
    from feedscope.operators import metrics
    monkeypatch.setattr(metrics, "MAX_BROADCAST_EXPERIMENT_DAYS", 0)
    df = experiments.user_ctr(spark, base)
    assert "HashAggregate(keys=[exp_group" in plan_of(df)
    same = sorted(tuple(r) for r in df.collect())
    monkeypatch.setattr(metrics, "MAX_BROADCAST_EXPERIMENT_DAYS", 1_000_000)
    assert same == sorted(tuple(r) for r in experiments.user_ctr(spark, base).collect())


def test_drivers_multiply_no_users_by_dimension(spark, data_dir):
    from feedscope.operators.drivers import daily_values

    daily = daily_values(read_feed(spark, f"{data_dir}/sf0.001"), "dau", {"rows": F.count("*")})
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not [line for line in grouped if "user_id" in line and "dimension" in line]


def test_reach_carries_no_users_to_later_dates(spark):
    from feedscope.operators.audience import reach_between, reach_by_date

    # Made-up users far apart: one active on the 1st and 3rd, one on the 5th.
    active = spark.sql("select id * id * 1000000007 as user_id, date_add(date'2023-01-01', int(id * 2)) as date, 'feed' as app from range(3)")
    active = active.withColumn("user_id", F.when(F.col("date") < "2023-01-05", 0).otherwise(F.col("user_id")))
    reach = reach_by_date(active, week=3)
    carried = [line for line in reach._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate explode(sequence(0" in line]
    assert carried and not [line for line in carried if "user" in line]
    got = {str(r.date)[-2:]: (r.dau, r.wau, r.mau) for r in reach.where("app = 'any'").collect()}
    assert got == {"01": (1, 1, 1), "02": (0, 1, 1), "03": (1, 1, 1), "04": (0, 1, 1), "05": (1, 2, 2)}
    between = {r["app"]: r["users"] for r in reach_between(active, dt.date(2023, 1, 1), dt.date(2023, 1, 4)).collect()}
    assert between == {"feed": 1, "any": 1}

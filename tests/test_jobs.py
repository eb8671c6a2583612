"""Table-writing jobs: reruns change nothing, backfills resume, ingestion is idempotent."""

import datetime as dt
import os
import tempfile

import pytest

from feedscope.plans import experiments
from tests.fixtures import DAY, slice_logs


def test_drop_scratch_removes_only_folders_it_made(spark):
    from feedscope.session import drop_scratch, fresh_dir, materialize

    keep = tempfile.mkdtemp(prefix="keep-")
    staged = materialize(spark.range(10), "scratch-test")
    assert staged.count() == 10
    made = fresh_dir(spark, "scratch-test")
    spark.range(3).write.parquet(made)
    assert os.path.isdir(made)
    assert drop_scratch(spark) >= 2
    assert not os.path.exists(made) and os.path.isdir(keep)


def test_histograms_hold_every_value_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    smoothed = experiments.smoothed_ctr_histogram(spark, base).groupBy("experiment_id", "exp_group").sum("n").collect()
    users = experiments._units(spark, base)[0].where("role is not null").groupBy("experiment_id", "exp_group").count().collect()
    assert users and {tuple(r) for r in smoothed} == {tuple(r) for r in users}
    replicates = experiments.poisson_bootstrap(spark, base).where("ctr is not null").groupBy("experiment_id", "exp_group").count().collect()
    binned = experiments.bootstrap_ctr_histogram(spark, base).groupBy("experiment_id", "exp_group").sum("n").collect()
    assert replicates and {tuple(r) for r in binned} == {tuple(r) for r in replicates}
    middle = experiments.bootstrap_interval(spark, base).where("mean_difference is not null").collect()
    bins = experiments.bootstrap_difference_histogram(spark, base).collect()
    for r in middle:
        own = [b for b in bins if b.experiment_id == r.experiment_id]
        assert sum(b.n for b in own) == r.replicates
        assert abs(sum(b.n * (b.lower + b.upper) / 2 for b in own) / r.replicates - r.mean_difference) <= own[0].upper - own[0].lower

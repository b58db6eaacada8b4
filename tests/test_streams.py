"""Streaming jobs equal their batch counterparts, over several micro-batches and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger import jobs, read_ledger, sinks
from fundledger.session import job_folder, local_path
from fundledger.sources.ledger import stream_table

PARTS = 4


@pytest.fixture(scope="module")
def landing(spark, tiny):
    """A ledger folder whose postings and project lines arrive as several files."""
    root = tempfile.mkdtemp(prefix="fundledger-landing-")
    ledger = read_ledger(spark, tiny)
    for name in ("gl_detail", "pa_transact_detail"):
        df = ledger.raw(name)
        df.repartition(PARTS).write.parquet(f"{root}/{name}.parquet")
    for name in ("gl_master", "gl_object", "ap_vendor", "pa_project_master"):
        ledger.raw(name).write.parquet(f"{root}/{name}.parquet")
    return root


def feed(spark, root, name):
    return stream_table(spark, root, name, files_per_batch=1)


MANY_FILES = [
    "stream_account_period_totals",
    "stream_budget_overrun_alerts",
    "stream_dedupe_postings",
    "stream_fund_ytd_actuals",
    "stream_late_posting_split",
    "stream_posting_upserts",
    "stream_project_running_totals",
    "stream_vendor_monthly_spend",
]


@pytest.mark.parametrize("job", MANY_FILES)
def test_small_files_share_a_micro_batch(spark, landing, job):
    getattr(jobs, job)(spark, landing)
    checkpoints = f"{local_path(job_folder(spark, job, landing))}/_checkpoints"
    for name in os.listdir(checkpoints):
        assert [n for n in os.listdir(f"{checkpoints}/{name}/commits") if n.isdigit()] == ["0"]


def test_upserts_leave_earlier_batches_as_they_are(spark):
    path = tempfile.mkdtemp(prefix="fundledger-upserts-")
    add = lambda rows, batch: sinks.upsert_batch(spark.createDataFrame(rows, "k int, v int"), path, batch, ["k"], [F.desc("v")])
    files = lambda: {os.path.join(d, n) for d, _, names in os.walk(path) for n in names if n.endswith(".parquet")}
    add([(1, 1), (1, 3), (2, 5)], "0")
    first = files()
    for _ in range(2):  # again, as after a failure
        add([(1, 2), (2, 6), (3, 1)], "1")
    assert first < files()
    got = sinks.latest_rows(spark, path, T.StructType.fromDDL("k int, v int"), ["k"], [F.desc("v")])
    assert sorted(map(tuple, got.collect())) == [(1, 3), (2, 6), (3, 1)]


@pytest.fixture(scope="module")
def ordered_landing(spark, tiny):
    """Postings arriving as files in posting-time order, one file per time range."""
    import time

    root = tempfile.mkdtemp(prefix="fundledger-ordered-")
    target = os.path.join(root, "gl_detail.parquet")
    os.makedirs(target)
    ledger = read_ledger(spark, tiny)
    ranked = ledger.gl_detail.withColumn("__r", F.ntile(PARTS).over(Window.orderBy("j_post_dt", "j_jnl_number", "j_jnl_line")))
    for i in range(1, PARTS + 1):
        staged = tempfile.mkdtemp(prefix="fundledger-arrival-")
        ranked.filter(F.col("__r") == i).drop("__r").coalesce(1).write.mode("overwrite").parquet(staged + "/x")
        for name in os.listdir(staged + "/x"):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staged, "x", name), os.path.join(target, f"{i:03d}.parquet"))
        time.sleep(1.1)
    for name in ("gl_master", "pa_transact_detail", "gl_object", "ap_vendor", "pa_project_master"):
        ledger.raw(name).write.parquet(f"{root}/{name}.parquet")
    return root

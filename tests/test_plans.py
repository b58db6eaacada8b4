"""Plan shapes: no Python in the reports, no pair-producing joins, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from fundledger import jobs, read_ledger
from fundledger.plans import ingest, postings, reports
from fundledger.schemas import TABLES


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def ledger(spark, tiny):
    return read_ledger(spark, tiny)


@pytest.mark.parametrize(
    "build",
    [
        lambda l: reports.quarterly_report(l),
        lambda l: reports.financial_planning_report(l),
        lambda l: reports.project_detail_report(l),
    ],
)
def test_reports_stay_in_the_jvm_without_pair_joins(ledger, build):
    text = plan_text(build(ledger))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in text


def test_project_report_pushes_filters_and_broadcasts_the_catalogue(ledger):
    text = plan_text(reports.project_detail_report(ledger))
    assert "StringStartsWith(a_project,PW15-0000100)" in text
    assert "LessThanOrEqual(jl_effective_dt" in text
    assert "BroadcastHashJoin" in text


def test_report_scans_read_only_needed_columns(ledger):
    text = plan_text(reports.quarterly_report(ledger))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "j_jnl_number" in line]
    assert scans and all("j_desc" not in line for line in scans)


def aggregates_before_shuffle(df) -> bool:
    tree = plan_text(df).split("\n\n")[0]
    return "HashAggregate" in tree[tree.rindex("Exchange") :]


def test_duplicate_postings_are_shuffled_before_counting(ledger):
    assert not aggregates_before_shuffle(postings.duplicate_postings(ledger))


def test_audit_sample_is_shuffled_before_counting_copies(ledger):
    assert not aggregates_before_shuffle(postings.audit_sample_postings(ledger))


def test_quality_report_shuffles_postings_before_counting_copies(ledger):
    assert not aggregates_before_shuffle(ingest._repeated_rows("gl_detail", ledger.gl_detail))


def test_enriched_postings_are_written_in_parts_of_their_own(spark, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [(n, 1, "100", "200000", 2018 + n % 2, 1, "GEN", None, None, None, None) for n in range(40)]
    made_up = spark.createDataFrame(rows, TABLES["gl_detail"]).repartition(8)
    made_up.write.mode("overwrite").parquet(f"{tmp_path}/gl_detail.parquet")
    enriched = jobs.account_postings_enriched(spark, str(tmp_path)).withColumn("file", F.input_file_name())
    files = enriched.groupBy("j_transact_year").agg(F.count_distinct("file"), F.count("*"))
    assert sorted(map(tuple, files.collect())) == [(2018, 1, 20), (2019, 1, 20)]

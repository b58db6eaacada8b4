"""The reports on sample ledgers: order, and rows that do not depend on partitions."""

from __future__ import annotations

import pytest

from fundledger import read_ledger
from fundledger.plans import reports
from tests.conftest import rows_of


def test_quarterly_report_is_ordered_by_object(spark, tiny):
    objects = [r.a_object for r in reports.quarterly_report(read_ledger(spark, tiny)).collect()]
    assert objects == sorted(objects)


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_splitting_hot_keys_changes_no_row(spark, source, request):
    ledger = read_ledger(spark, request.getfixturevalue(source))
    for report in (reports.quarterly_report, reports.financial_planning_report):
        assert rows_of(report(ledger, rows_per_task=400)) == rows_of(report(ledger))


def test_reports_survive_repartitioning(spark, tiny):
    """The same rows come out however the inputs are split into partitions."""
    ledger = read_ledger(spark, tiny)
    shuffled = ledger.with_table("gl_detail", ledger.gl_detail.repartition(7)).with_table(
        "gl_master", ledger.gl_master.repartition(3)
    )
    assert rows_of(reports.quarterly_report(ledger)) == rows_of(reports.quarterly_report(shuffled, rows_per_task=100))
    assert rows_of(reports.financial_planning_report(ledger)) == rows_of(reports.financial_planning_report(shuffled))

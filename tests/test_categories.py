"""Category rules: order, overlaps, gaps, typed comparisons and NULL codes."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from fundledger.functions.categories import MONTHLY_RULES, QUARTERLY_RULES, classify_monthly, classify_quarterly
from fundledger.schemas import GL_MASTER


def classify(spark, fn, rows):
    """Classify made-up accounts built from (object, project, type, charcode, fund)."""
    full = [(f"{i:09d}", obj, proj, typ, cc, fund, 2018, 2019, None, None, None, None) for i, (obj, proj, typ, cc, fund) in enumerate(rows)]
    out = fn(spark.createDataFrame(full, GL_MASTER)).orderBy("a_org").collect()
    return [(r[-2], r[-1]) for r in out]


def test_rule_sets_have_expected_sizes():
    assert len(MONTHLY_RULES) == 21
    assert len(QUARTERLY_RULES) == 61


@pytest.mark.parametrize(
    "row, code, label",
    [
        (("317600", "", "R", "31", "001"), "316.80", "Other Taxes"),
        (("317600", "", "R", "31", "101"), "317.00", "TBD Vehicle Fee"),
        (("336060", "21", "R", "33", "104"), "336.10", "State Shared Revenues"),
        (("336060", "94", "R", "33", "104"), "336.20", "Liquor Tax and Profits"),
        (("336060", "96", "R", "33", "104"), None, None),
        (("336060", "X1", "R", "33", "104"), None, None),
        (("341500", "", "E", "30", "104"), "341.00", "Government and Public Safety Fees"),
        (("395200", "", "R", "39", "104"), "395.20", "Compensation for Loss of Assets"),
        (("398000", "", "R", "39", "104"), "395.20", "Insurance Recoveries"),
        (("440001", "", "E", "40", "104"), None, None),
        (("120000", "", "E", "10", "104"), "10.00", "Salaries and Wages"),
        (("120001", "", "E", "10", "104"), None, None),
        (("316401", "", "R", "31", "104"), None, None),
        (("361402", "", "R", "36", "104"), "368.00", "Special Assessment LID Revenue"),
        (("597000", "", "E", "90", "104"), "90.00", "Transfers Out"),
        (("300000", "", None, "30", "104"), None, None),
    ],
)
def test_quarterly_rules(spark, row, code, label):
    ((got_code, got_label),) = classify(spark, classify_quarterly, [row])
    assert (got_code, got_label) == ((D(code) if code else None), label)


@pytest.mark.parametrize(
    "row, code, label",
    [
        (("311104", "", "R", "31", "101"), "31.10", "Property Tax"),
        (("311105", "", "R", "31", "101"), None, None),
        (("311100", "", "E", "31", "101"), None, None),
        (("420000", "", "E", "40", "101"), None, None),
        (("420001", "", "E", "40", "101"), "40.00", "Other Services"),
        (("597000", "", "E", "50", "101"), "50.00", "Intergovernmental Services"),
        (("590000", "", "E", "90", "101"), "90.00", "Other Financing Uses"),
        (("590000", "", "E", "50", "101"), "597.00", "Transfers Out"),
        (("397000", "", "R", "39", "101"), "397.00", "Transfers In"),
        (("395100", "", "R", "39", "101"), "36.00", "Miscellaneous Revenue"),
        (("110000", "", "E", "15", "101"), "10.00", "Salaries and Benefits"),
        (("700000", "", "E", None, "101"), None, None),
    ],
)
def test_monthly_rules(spark, row, code, label):
    ((got_code, got_label),) = classify(spark, classify_monthly, [row])
    assert (got_code, got_label) == ((D(code) if code else None), label)


def test_blank_project_is_zero_and_non_numeric_object_fails(spark):
    ((code, _),) = classify(spark, classify_quarterly, [("336060", "", "R", "33", "104")])
    assert code is None
    with pytest.raises(Exception):
        classify(spark, classify_quarterly, [("ABC", "", "E", "40", "104")])

"""Rule-based revenue and expense categories of accounts.

A category rule is a condition on an account's codes plus the category code
and label it assigns.  Rules are tried in order and the first match wins; an
account that no rule matches gets NULL code and label.  A rule that tests a
NULL field does not match, so later rules may still catch the account.

A rule may test the object, account type, character code, fund and project, each
against a list of codes and inclusive ranges, such as ``"347000-347999 361402"``;
``"420000-"`` has no upper end.  Two rule sets ship with the library:

* ``MONTHLY_RULES`` - the broad categories of the department planning report,
  comparing all codes as text;
* ``QUARTERLY_RULES`` - the fine categories of the quarterly financial report,
  comparing object, fund and project as integers and type and character code
  as text.

Users with another chart of accounts pass their own list to :func:`classify`.
The whole list becomes one ``CASE`` expression, built in a single call and
evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Codes:
    """SQL expressions for the codes a rule may test, and which of them are numbers."""

    obj: str
    type: str
    charcode: str
    fund: str
    project: str
    numbers: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Rule:
    """A category and the codes that belong to it; a field left out is not tested."""

    code: str
    label: str
    objects: str | None = None
    but_not: str | None = None
    type: str | None = None
    charcode: str | None = None
    fund: str | None = None
    project: str | None = None


def text_codes() -> Codes:
    """All codes as text (the planning report's comparisons)."""
    return Codes("a_object", "a_account_type", "a_charcode", "a_fund_seg1", "a_project")


def numeric_codes() -> Codes:
    """Object, fund and project as integers (the quarterly report's comparisons).

    A non-numeric object or fund fails the query instead of silently falling
    through every rule; a blank project is 0 and a text project matches no
    project rule.
    """
    return Codes(
        obj="CAST(a_object AS INT)",
        type="a_account_type",
        charcode="a_charcode",
        fund="CAST(a_fund_seg1 AS INT)",
        project="CASE WHEN rtrim(a_project) = '' THEN 0 ELSE try_cast(a_project AS INT) END",
        numbers=frozenset({"obj", "fund", "project"}),
    )


# Planning (monthly) categories: object, type and character code compared as
# text; code, label and condition in the report's order.
MONTHLY_RULES: tuple[Rule, ...] = (
    Rule("31.1", "Property Tax", objects="311100-311104", type="R"),
    Rule("31.2", "Sales Taxes", objects="313110-313710", type="R"),
    Rule("31.61", "Business and Occupation Tax", objects="316100", type="R"),
    Rule("31.64", "Solid Waste Utility Tax", objects="316401-316470", type="R"),
    Rule("31.68", "Gambling Taxes", objects="316800-316840", type="R"),
    Rule("31.9", "Parking Tax", objects="317200-318120", type="R"),
    Rule("31.8", "Real Estate Excise Taxes", objects="318340-318350", type="R"),
    Rule("32", "Licenses and Permits", charcode="32"),
    Rule("33", "Intergovernmental Revenue", charcode="33"),
    Rule("34", "Charges for Goods and Services", charcode="34"),
    Rule("36", "Miscellaneous Revenue", but_not="397000", charcode="35-39"),
    Rule("397", "Transfers In", objects="397000"),
    Rule("10", "Salaries and Benefits", charcode="10-20"),
    Rule("30", "Supplies", charcode="30"),
    Rule("41", "Professional Services", objects="410000-419999"),
    Rule("40", "Other Services", objects="420000-", but_not="420000", charcode="40"),
    Rule("50", "Intergovernmental Services", but_not="590000", charcode="50"),
    Rule("60", "Capital Outlay", charcode="60"),
    Rule("70", "Debt Services", charcode="70-80"),
    Rule("90", "Other Financing Uses", but_not="597000", charcode="90"),
    Rule("597", "Transfers Out", objects="590000 597000"),
)

# Quarterly categories: object, fund and project compared as integers, type and
# character code as text; code, label and condition in the report's order.
QUARTERLY_RULES: tuple[Rule, ...] = (
    Rule("311", "Property Tax", objects="311100-311104", type="R"),
    Rule("313", "Sales Tax", objects="313110-313710", type="R"),
    Rule("316.1", "Business and Occupation Tax", objects="316100", type="R"),
    Rule("316.41", "Utility Tax", objects="316401-316470", type="R", fund="1"),
    Rule("316.42", "Solid Waste Utility Tax", objects="316401-316470", type="R", fund="101"),
    Rule("316.8", "Other Taxes", objects="316800-318110", type="R", fund="1"),
    Rule("317", "TBD Vehicle Fee", objects="317600"),
    Rule("318.1", "Parking Tax", objects="318120"),
    Rule("318.3", "Real Estate Excise Tax", objects="318340-318350", type="R"),
    Rule("321", "Miscellaneous Licenses and Receipts", objects="321700 321991 322300"),
    Rule("321.91", "Franchise Fees", objects="321910-321912"),
    Rule("321.99", "Business Licenses", objects="321990"),
    Rule("322.1", "Permits - Building Related", objects="322101-322104"),
    Rule("322.2", "Permits - Electrical", objects="322106"),
    Rule("322.4", "Permits - Right of Way", objects="322400"),
    Rule("333", "Federal Grants", objects="331000-333999"),
    Rule("334", "State Grants", objects="334000-334999"),
    Rule("336.1", "State Shared Revenues", objects="336060", project="21-93"),
    Rule("336.2", "Liquor Tax and Profits", objects="336060", project="94-95"),
    Rule("337", "Intergovernmental Revenues", objects="337100-337220", but_not="337110"),
    Rule("337.1", "Seattle City Light Franchise Fee", objects="337110"),
    Rule("341", "Government and Public Safety Fees", objects="341000-342999"),
    Rule("343", "Storm Drainage Fees and Charges", objects="343000-343999"),
    Rule("345.1", "Planning and Development Fees", objects="345830 345892 345893 345894"),
    Rule("345.2", "Building Plan Review Fees", objects="345810 345831 345832 345833 345834"),
    Rule("345.8", "Mitigation Fees", objects="345811 345820 345850 345851"),
    Rule("347", "Recreation Fees", objects="347000-347999"),
    Rule("35", "Fines and Penalties", charcode="35"),
    Rule("361", "Investment Income", objects="361000-361410", but_not="361402 361403"),
    Rule("362", "Rental Income", objects="362000-362999"),
    Rule("363", "Miscellaneous Revenue", objects="367000-393100", but_not="361402 361403 368100 368102"),
    Rule("368", "Special Assessment LID Revenue", objects="361402 361403 368100 368102"),
    Rule("395.1", "Sale of Capital Assets", objects="395100"),
    Rule("395.2", "Compensation for Loss of Assets", objects="395200"),
    Rule("397", "Transfers In", objects="344100 348000 397000"),
    Rule("395.2", "Insurance Recoveries", objects="398000"),
    Rule("10", "Salaries and Wages", objects="110000-120000"),
    Rule("20", "Personnel Benefits", objects="210000-299999"),
    Rule("30", "Supplies", objects="300000-399999", type="E"),
    Rule("41", "Professional Services", objects="410000-419999"),
    Rule("42", "Telephone/Internet", objects="420000-429999"),
    Rule("43", "Travel", objects="430000-439999"),
    Rule("44", "Taxes and Assessments", objects="440000"),
    Rule("45", "Operating Rents and Leases", objects="450000"),
    Rule("46", "Insurance", objects="460000"),
    Rule("47", "Utilities", objects="470000"),
    Rule("48", "Repairs and Maintenance", objects="480000-489999"),
    Rule("49", "Admissions and Trips", objects="494900"),
    Rule("49.1", "Memberships and Dues", objects="494910"),
    Rule("49.2", "Printing/Binding/Copying", objects="494920"),
    Rule("49.3", "Registration and Training", objects="494930"),
    Rule("49.4", "Subscriptions and Publications", objects="494940"),
    Rule("49.5", "Miscellaneous Services", objects="494010 494020 494030 494950 494960 494970 494980 494990 494995"),
    Rule("50", "Intergovernmental Services", objects="500000-589999", but_not="510100 510300 510350"),
    Rule("50.1", "Police Services", objects="510100"),
    Rule("50.2", "Jail Services", objects="510300"),
    Rule("50.3", "Municipal Court Services", objects="510350"),
    Rule("60", "Capital Outlay", objects="600000-699999"),
    Rule("70", "Debt Service Principal", objects="700000-799999"),
    Rule("80", "Debt Service Interest", objects="800000-899999"),
    Rule("90", "Transfers Out", objects="590000 597000"),
)


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _listed(column: str, codes: str, number: bool) -> str:
    """A test whether ``column`` is one of ``codes`` or lies in one of its ranges."""
    literal = (lambda c: str(int(c))) if number else _sql_text
    single, tests = [literal(c) for c in codes.split() if "-" not in c], []
    if single:
        tests.append(f"{column} IN ({', '.join(single)})")
    for first, last in (c.split("-") for c in codes.split() if "-" in c):
        tests.append(f"{column} BETWEEN {literal(first)} AND {literal(last)}" if last else f"{column} >= {literal(first)}")
    return f"({' OR '.join(tests)})"


def condition_sql(rule: Rule, columns: dict[str, str], numbers: frozenset[str]) -> str:
    """Whether an account meets the rule's own condition; never NULL."""
    fields = {"obj": rule.objects, "type": rule.type, "charcode": rule.charcode, "fund": rule.fund, "project": rule.project}
    tests = [_listed(columns[f], codes, f in numbers) for f, codes in fields.items() if codes]
    if rule.but_not:
        tests.append(f"NOT {_listed(columns['obj'], rule.but_not, 'obj' in numbers)}")
    return f"coalesce({' AND '.join(tests) or 'true'}, false)"


def category_sql(rules: Sequence[Rule], columns: dict[str, str], numbers: frozenset[str]) -> str:
    """One struct-valued CASE: the first matching rule's (code, label), else NULL."""
    arms = []
    for rule in rules:
        code = Decimal(rule.code)
        arms.append(
            f"WHEN {condition_sql(rule, columns, numbers)} THEN named_struct('code', CAST({code} AS DECIMAL(5,2)), "
            f"'label', {_sql_text(rule.label)})"
        )
    return "CASE " + " ".join(arms) + " END"


FIELDS = ("obj", "type", "charcode", "fund", "project")


def _with_rules(accounts: DataFrame, codes: Codes, name: str, sql: Callable[[dict[str, str]], str]) -> DataFrame:
    """Add column ``name``, given by ``sql`` over the typed codes.

    Each typed code is computed once into a helper column, so the rules
    compare plain values instead of converting a code once per rule.
    """
    helpers = {f"__c_{f}": F.expr(getattr(codes, f)) for f in FIELDS}
    return accounts.withColumns(helpers).withColumn(name, F.expr(sql({f: f"`__c_{f}`" for f in FIELDS}))).drop(*helpers)


def with_matching_rules(accounts: DataFrame, rules: Sequence[Rule], codes: Codes, name: str) -> DataFrame:
    """Add the numbers, from 1, of all rules whose own condition an account meets."""

    def numbers(columns: dict[str, str]) -> str:
        return f"array_compact(array({', '.join(f'CASE WHEN {condition_sql(r, columns, codes.numbers)} THEN {i} END' for i, r in enumerate(rules, 1))}))"

    return _with_rules(accounts, codes, name, numbers)


def classify(
    accounts: DataFrame,
    rules: Sequence[Rule],
    codes: Codes,
    code_name: str,
    label_name: str,
) -> DataFrame:
    """Add the category code and label columns to an accounts DataFrame."""
    tmp = "__category"
    found = _with_rules(accounts, codes, tmp, lambda columns: category_sql(rules, columns, codes.numbers))
    return found.withColumn(code_name, F.col(f"{tmp}.code")).withColumn(label_name, F.col(f"{tmp}.label")).drop(tmp)


def classify_monthly(accounts: DataFrame) -> DataFrame:
    """Planning-report category: ``monthly_report_orgs`` and ``monthly_report_org_names``."""
    return classify(accounts, MONTHLY_RULES, text_codes(), "monthly_report_orgs", "monthly_report_org_names")


def classify_quarterly(accounts: DataFrame) -> DataFrame:
    """Quarterly-report category: ``quarterly_report_orgs`` and ``quarterly_report_orgs_names``."""
    return classify(
        accounts, QUARTERLY_RULES, numeric_codes(), "quarterly_report_orgs", "quarterly_report_orgs_names"
    )

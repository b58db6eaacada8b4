"""Journal source kinds and code tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contract, purchase-order and budget entries: never counted as actuals.
NON_ACTUAL = ("COE", "COM", "POE", "POM", "POL", "COL", "BUA", "BUC")
# Purchase-order and contract entries (commitments).
COMMITMENT = ("POE", "POM", "POL", "COE", "COM", "COL")
PURCHASE_ORDER = ("POE", "POM", "POL")
CONTRACT = ("COE", "COM", "COL")
BUDGET_ENTRY = ("BUA", "BUC")
# Generated entries (payroll, allocations), and the project budget/actual kinds.
GENERATED = "GEN"
PROJECT_BUDGET = ("PAJ",)
PROJECT_ACTUAL = ("API", "PAC")
INVOICE = "API"


def counts_as_actual(source: Column) -> Column:
    """True when a posting of this source is an actual (NULL source is not)."""
    return source.isNotNull() & ~source.isin(*NON_ACTUAL)


def match_codes(
    col: Column,
    between: tuple | None = None,
    any_of: Iterable = (),
    none_of: Iterable = (),
) -> Column:
    """Test a code against an inclusive range, a set, or a range with holes.

    The bounds' type decides the comparison: strings compare as text, numbers
    as numbers (cast the column first).  A NULL code matches nothing.
    """
    cond = F.lit(True)
    if between is not None:
        cond = cond & col.between(between[0], between[1])
    any_of = list(any_of)
    if any_of:
        cond = cond & col.isin(*any_of)
    none_of = list(none_of)
    if none_of:
        cond = cond & ~col.isin(*none_of)
    return cond


def code_as_int(col: Column) -> Column:
    """A code compared as an integer; a non-numeric code fails the query."""
    return col.cast("int")


def project_as_int(col: Column) -> Column:
    """A project segment as an integer: blank is 0, text codes give NULL."""
    return F.when(F.rtrim(col) == "", F.lit(0)).otherwise(col.try_cast("int"))

"""Maintaining category rules: what each rule catches, and a map of all object codes.

Rules can also live in a table, one row per rule with the fields of
:class:`fundledger.functions.categories.Rule` (see :data:`RULES`), which users may
replace or extend.  :func:`object_segments` cuts the overlapping code ranges of such
a table into disjoint segments that each name the rules accepting them.  An account
is then classified by looking its object up and testing those few rules alone,
however long the list is.
"""

from __future__ import annotations

from dataclasses import fields
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions.categories import MONTHLY_RULES, QUARTERLY_RULES, Rule, numeric_codes, text_codes, with_matching_rules
from fundledger.functions.codes import project_as_int
from fundledger.plans import reports as R
from fundledger.sources.ledger import Ledger

LISTS = {
    "M": (MONTHLY_RULES, text_codes(), R.PLANNING_EXCLUDED_CHARCODES),
    "Q": (QUARTERLY_RULES, numeric_codes(), R.QUARTERLY_EXCLUDED_CHARCODES),
}
#: ``numeric`` says that fund and project are compared as numbers, else as text.
RULES = (
    "rule_list string, number int, numeric boolean, category_code decimal(5,2), category_label string, "
    "objects string, but_not string, type string, charcode string, fund string, project string"
)
CODES = 1_000_000
BLOCK = 10_000


def category_rule_audit(ledger: Ledger) -> DataFrame:
    """For every rule of both reports: the accounts that meet its condition, those it is assigned, and the earlier rules that take the others."""
    audits = []
    for name, (rules, codes, charcodes) in LISTS.items():
        accounts = R.exclude_charcodes(R.exclude_balance_sheet(ledger.accounts), charcodes)
        met = with_matching_rules(accounts, rules, codes, "_met").select(F.get("_met", F.lit(0)).alias("_first"), F.explode("_met").alias("number"))
        own = F.col("_first") == F.col("number")
        taken = F.sort_array(F.collect_set(F.when(~own, F.col("_first"))))
        counts = met.groupBy("number").agg(F.count(F.lit(1)).alias("matching"), F.count(F.when(own, 1)).alias("assigned"), taken.alias("_taken"))
        audits.append(counts.withColumn("rule_list", F.lit(name)))
    every = rule_table(ledger.gl_master.sparkSession).join(reduce(DataFrame.unionByName, audits), ["rule_list", "number"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    taken_by = F.transform(F.coalesce("_taken", F.array().cast("array<int>")), lambda n: F.concat("rule_list", n.cast("string")))
    return every.select(rule_name().alias("rule"), "category_code", "category_label", count("matching"), count("assigned"), taken_by.alias("taken_by"))


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules of both reports as a table."""
    rest = [f.name for f in fields(Rule)][2:]
    rows = [
        (name, i, bool(codes.numbers), Decimal(rule.code), rule.label, *(getattr(rule, f) for f in rest))
        for name, (rules, codes, _) in LISTS.items()
        for i, rule in enumerate(rules, 1)
    ]
    return spark.createDataFrame(rows, RULES)


def rule_name() -> Column:
    return F.concat("rule_list", F.col("number").cast("string"))


def object_segments(rules: DataFrame) -> DataFrame:
    """The longest runs of object codes that the same rules accept: ``rule_list``, ``first``, ``last``, ``accepting``.

    ``accepting`` holds the rules themselves, in order.  Every code from 000000 to
    999999 lies in one segment of each list.
    """
    code = lambda text: text.cast("int")
    item = F.explode(F.split(F.coalesce("objects", F.lit("000000-999999")), " "))
    ends = rules.withColumn("_item", item).withColumn("_ends", F.split("_item", "-"))
    last = F.element_at("_ends", -1)
    ranges = ends.select("rule_list", "number", code(F.get("_ends", F.lit(0))).alias("low"), F.when(last == "", CODES - 1).otherwise(code(last)).alias("high"))
    holes = rules.filter("but_not is not null").select("rule_list", "number", F.explode(F.split("but_not", " ")).alias("_hole")).withColumn("_hole", code(F.col("_hole")))

    # A new segment can only start at 0, at a range's ends and around a hole.
    starts = [rules.select("rule_list", F.lit(0).alias("first")), ranges.select("rule_list", "low"), ranges.select("rule_list", F.col("high") + 1)]
    starts += [holes.select("rule_list", "_hole"), holes.select("rule_list", F.col("_hole") + 1)]
    in_order = Window.partitionBy("rule_list").orderBy("first")  # a few rows per rule
    pieces = reduce(DataFrame.union, starts).distinct().filter(F.col("first") < CODES)
    pieces = pieces.withColumn("last", F.coalesce(F.lead("first").over(in_order), F.lit(CODES)) - 1)

    inside = pieces.join(ranges, "rule_list").filter(F.col("first").between(F.col("low"), F.col("high"))).select("rule_list", "first", "number").distinct()
    inside = inside.join(holes.withColumnRenamed("_hole", "first"), ["rule_list", "number", "first"], "left_anti")
    rule = F.struct("number", *[c for c in rules.columns if c not in ("rule_list", "number")])
    named = inside.join(rules.select("rule_list", "number", rule.alias("_rule")), ["rule_list", "number"])
    accepted = named.groupBy("rule_list", "first").agg(F.sort_array(F.collect_list("_rule")).alias("accepting"))
    known = pieces.join(accepted, ["rule_list", "first"], "left").withColumn("_numbers", F.coalesce("accepting.number", F.array().cast("array<int>")))

    changed = ~F.col("_numbers").eqNullSafe(F.lag("_numbers").over(in_order))
    runs = known.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(in_order))
    return runs.groupBy("rule_list", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("accepting").alias("accepting")).drop("_run")


def _object_code(column: str) -> Column:
    """The object as a number, NULL unless it is exactly six digits."""
    return F.when(F.col(column).rlike("^[0-9]{6}$"), F.col(column).try_cast("int"))


def _located(objects: DataFrame, segments: DataFrame) -> DataFrame:
    """``objects`` (column ``_code``) with the segment each lies in, one row per rule list.

    Both sides meet by blocks of codes, so a code is compared with the segments of its block only.
    """
    blocks = segments.withColumn("_block", F.explode(F.sequence((F.col("first") / BLOCK).cast("int"), (F.col("last") / BLOCK).cast("int"))))
    placed = objects.filter("_code is not null").withColumn("_block", (F.col("_code") / BLOCK).cast("int"))
    return placed.join(blocks, "_block").filter(F.col("_code").between(F.col("first"), F.col("last"))).drop("_block")


def object_rule_map(ledger: Ledger, rules: DataFrame | None = None) -> DataFrame:
    """Every object code's place among the rules, with the accounts and postings that lie there."""
    segments = object_segments(rule_table(ledger.gl_master.sparkSession) if rules is None else rules)
    count = lambda df, name: df.groupBy(_object_code("a_object").alias("_code")).agg(F.count(F.lit(1)).alias(name))
    used = count(ledger.accounts, "accounts").join(count(ledger.postings, "postings"), "_code", "full")
    totals = _located(used, segments).groupBy("rule_list", "first").agg(F.sum("accounts").alias("accounts"), F.sum("postings").alias("postings"))
    names = F.transform(F.coalesce("accepting.number", F.array().cast("array<int>")), lambda n: F.concat("rule_list", n.cast("string")))
    text = lambda c: F.lpad(F.col(c).cast("string"), 6, "0")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return segments.join(totals, ["rule_list", "first"], "left").select(
        "rule_list", text("first").alias("first_object"), text("last").alias("last_object"), names.alias("rules"), number("accounts"), number("postings")
    )


def classify_by_map(accounts: DataFrame, rules: DataFrame, rule_list: str) -> DataFrame:
    """``accounts`` with ``category_code`` and ``category_label`` of the first matching rule of one list, found through the map.

    Accounts whose object is not six digits have no category.
    """
    segments = object_segments(rules.filter(F.col("rule_list") == rule_list))
    coded = accounts.withColumn("_code", _object_code("a_object"))
    places = _located(coded.select("_code").distinct(), segments).select("_code", "accepting")

    def listed(value: Column, codes: Column) -> Column:
        low, high = (lambda c: F.split_part(c, F.lit("-"), F.lit(1))), (lambda c: F.split_part(c, F.lit("-"), F.lit(-1)))
        kind = dict(accounts.select(value.alias("v")).dtypes)["v"]
        return codes.isNull() | F.coalesce(F.exists(F.split(codes, " "), lambda c: (value >= low(c).try_cast(kind)) & ((high(c) == "") | (value <= high(c).try_cast(kind)))), F.lit(False))

    def either(rule: Column, text: Column, number: Column, codes: Column) -> Column:
        return F.when(rule["numeric"], listed(number, codes)).otherwise(listed(text, codes))

    def fits(rule: Column) -> Column:
        plain = listed(F.col("a_account_type"), rule["type"]) & listed(F.col("a_charcode"), rule["charcode"])
        fund = either(rule, F.col("a_fund_seg1"), F.col("a_fund_seg1").try_cast("int"), rule["fund"])
        return plain & fund & either(rule, F.col("a_project"), project_as_int(F.col("a_project")), rule["project"])

    found = coded.join(places, "_code", "left").withColumn("_rule", F.get(F.filter("accepting", fits), F.lit(0)))
    return found.select(*accounts.columns, "_rule.category_code", "_rule.category_label")

"""Finding and masking personal data with SQL functions only.

Four exact patterns with checks (email, IP address, payment card, phone) always
count.  On top of them, broad generators propose spans in other formats:
numbers in groups, spelled-out addresses, account and identity numbers.
Boosted trees judge each proposal by its format and by the words before it,
and a threshold per kind, set on examples that training did not use, selects.

The trees are trained by Spark on examples that ``training_examples`` builds
from number formats and their usual context, and are then written out as one
SQL expression, so texts are searched inside the scan: no text is shuffled and
no proposal is exploded into rows.

Positions count code points.  A null text counts as empty and has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A pattern that starts with a run of characters is anchored to the run's start
# or to the end of the last match.  This finds the same spans as the plain
# pattern, but long runs without a match take linear time.  Possessive groups
# keep long lists of numbers off the regex engine's stack.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # Runs of digits, single blanks or hyphens between them, with 12 to 19 digits in all.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Proposals: kind of span and where to look for it.
PROPOSALS = {
    "phone": r"(?<![0-9+(.-])(?<![0-9] )\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[ .-][0-9])",
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40} ?[\[(] ?(?:at|AT) ?[\])] ?[A-Za-z0-9-]{2,40} ?(?:\.|[\[(] ?(?:dot|DOT) ?[\])]) ?[A-Za-z]{2,10}(?![A-Za-z])",
    "identity": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
}
#: What a text must hold for a pattern to be worth trying: a character, or any digit.
_NEEDS = {PATTERNS["email"]: ["@"], PATTERNS["phone"]: ["+"], PROPOSALS["email"]: ["at)", "at]", "at )", "at ]", "AT)", "AT]", "AT )", "AT ]"]}
CONTEXT = 32  # characters before a proposal that are searched for cue words
CUES = r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|contact|reach|mail|email|e-mail|write|ssn|social security|identity|iban|account|bank|transfer)\b"
CONTRARY = r"(?i)\b(order|invoice|version|isbn|issn|part|model|serial|page|chapter|section|ticket|build|item|table|figure|code|ratio|score)\b"

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(text: Column, pattern: str, digits: Column) -> Column:
    """All matches of ``pattern`` with their positions and the text before each.

    ``digits`` tells whether the text holds any.  Splitting by the pattern gives the text between matches; running lengths
    of both give positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    worth = digits if pattern not in _NEEDS else reduce(lambda a, b: a | b, (F.contains(text, F.lit(x)) for x in _NEEDS[pattern]))
    return F.when(worth & text.rlike(pattern), F.aggregate(parts, start, step, lambda done: done["spans"])).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice, less 9 above 9; the sum ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(F.try_to_number(F.left(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    if kind == "card":
        return _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def exact_spans(text: Column, kind: str, digits: Column) -> Column:
    """Spans of one of ``KINDS`` that match its pattern and pass its check."""
    return F.filter(_matches(text, PATTERNS[kind], digits), lambda s: _valid(kind, s["value"]))


# ------------------------------------------------------------- boosted trees

FEATURES = ("phone", "email", "identity", "account", "digits", "length", "marks", "brackets", "cue", "contrary")


def _features(kind: Column, value: Column, before: Column) -> list[Column]:
    flag = lambda c: c.cast("double")
    return [
        *(flag(kind == k) for k in PROPOSALS),
        flag(F.length(_digits(value))),
        flag(F.length(value)),
        flag(F.length(F.regexp_replace(value, "[^.-]", ""))),
        flag(F.length(F.regexp_replace(value, r"[^()\[\]]", ""))),
        flag(before.rlike(CUES)),
        flag(before.rlike(CONTRARY)),
    ]


# kind, format (9 stands for a digit, A for a capital), words before it, whether it is personal data
_EXAMPLES = [
    ("phone", "(999) 999-9999", "you can call me at ", 1),
    ("phone", "999-999-9999", "phone ", 1),
    ("phone", "999.999.9999", "my mobile is ", 1),
    ("phone", "(999) 999-9999", "and then ", 1),
    ("phone", "999 999 9999", "the values were ", 0),
    ("phone", "999-999-9999", "order number ", 0),
    ("phone", "999.999.9999", "see version ", 0),
    ("phone", "99 999 999", "a total of ", 0),
    ("phone", "999-999-999", "part ", 0),
    ("email", "name [at] mail.example", "write to ", 1),
    ("email", "name (at) mail (dot) example", "and ", 1),
    ("identity", "999-99-9999", "social security number ", 1),
    ("identity", "999-99-9999", "it was ", 1),
    ("identity", "999-99-9999", "serial ", 0),
    ("account", "AA99 9999 9999 9999 9999 99", "transfer it to iban ", 1),
    ("account", "AA99 9999 9999 9999 9999 99", "then ", 1),
    ("account", "AA99AAAA9999AAAA", "model ", 0),
    ("account", "AA99AAAAAAAAAAAA", "of the ", 0),
]


def training_examples(spark: SparkSession, rows: int = 1_800) -> DataFrame:
    """Labelled proposals: ``kind``, ``value``, ``before``, ``label``, ``held_out``.

    Each is a number format filled with characters drawn from a hash, after
    words that usually precede it.  Formats that also serve other uses are
    personal data only where nothing speaks against it.
    """
    known = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(f).alias("format"), F.lit(b).alias("before"), F.lit(y).alias("label")) for k, f, b, y in _EXAMPLES))
    drawn = spark.range(rows).select("id", F.element_at(known, (F.col("id") % len(_EXAMPLES) + 1).cast("int")).alias("e")).select("id", "e.*")
    fill = lambda c, i: F.when(c == "9", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).when(c == "A", F.char(F.pmod(F.xxhash64("id", i), F.lit(26)) + 65)).otherwise(c)
    value = F.array_join(F.transform(F.split("format", ""), fill), "")
    return drawn.select("kind", value.alias("value"), "before", "label", (F.floor(F.col("id") / len(_EXAMPLES)) % 4 == 0).alias("held_out"))


@dataclass(frozen=True)
class Judge:
    """Boosted trees over ``FEATURES``, as Spark prints them, and the least margin per kind."""

    trees: list[tuple[float, list[str]]]
    least: dict[str, float]

    def margin(self, kind: Column, value: Column, before: Column) -> Column:
        """Weighted sum of the trees for one proposal, as nested CASE expressions."""
        features = _features(kind, value, before)

        def branch(lines: Iterator[str]) -> Column:
            line = next(lines).strip()
            if line.startswith("Predict:"):
                return F.lit(float(line.removeprefix("Predict:")))
            feature, cut = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            low = branch(lines)
            next(lines)  # the Else of this If
            return F.when(features[int(feature)] <= float(cut), low).otherwise(branch(lines))

        return reduce(lambda a, b: a + b, (F.lit(w) * branch(iter(lines)) for w, lines in self.trees))

    def selects(self, kind: str, span: Column) -> Column:
        return self.margin(F.lit(kind), span["value"], span["before"]) >= self.least[kind]


def train_judge(spark: SparkSession, trees: int = 5, precision: float = 0.98) -> Judge:
    """Train the trees, and set the margin of each kind on held-out examples.

    It is the lowest margin at which at least ``precision`` of the examples at
    or above it are personal data.
    """
    examples = training_examples(spark)
    features = [c.alias(k) for k, c in zip(FEATURES, _features(F.col("kind"), F.col("value"), F.col("before")), strict=True)]
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples.select("label", "held_out", *features))
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=3, seed=7).fit(table.filter("not held_out"))
    judge = Judge([(w, t.toDebugString.splitlines()[1:]) for w, t in zip(model.treeWeights, model.trees, strict=True)], {})
    held = examples.filter("held_out").withColumn("margin", judge.margin(F.col("kind"), F.col("value"), F.col("before")))
    seen = held.groupBy("kind", "margin").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).collect()  # a row per leaf combination
    for kind in PROPOSALS:
        right = n = 0
        judge.least[kind] = float("inf")
        for r in sorted((r for r in seen if r.kind == kind), key=lambda r: -r.margin):
            right, n = right + r.right, n + r.n
            if right >= precision * n:
                judge.least[kind] = r.margin - 1e-9
    return judge


# -------------------------------------------------------------------- spans


def personal_spans(df: DataFrame, text_col: str = "text", judge: Judge | None = None) -> DataFrame:
    """``df`` with ``personal``: spans (start, end, kind, exact) in order of start.

    Exact spans all stay.  A proposal is added when the judge selects it and it
    overlaps no exact span.  A column named ``personal`` is replaced.
    """
    judge = judge or train_judge(df.sparkSession)
    text, digits = F.coalesce(F.col(text_col), F.lit("")), F.col("_digits")
    order = [*KINDS, *(k for k in PROPOSALS if k not in KINDS)]
    shape = lambda k, exact: lambda s: F.struct(s["start"].alias("start"), F.lit(order.index(k)).alias("rank"), s["end"].alias("end"), F.lit(k).alias("kind"), F.lit(exact).alias("exact"))
    exact = F.concat(*(F.transform(exact_spans(text, k, digits), shape(k, True)) for k in KINDS))
    more = F.concat(*(F.transform(F.filter(_matches(text, p, digits), partial(judge.selects, k)), shape(k, False)) for k, p in PROPOSALS.items()))
    own = [c for c in df.columns if c != "personal"]
    found = df.select(*own, text.rlike("[0-9]").alias("_digits")).select(*own, exact.alias("_exact"), more.alias("_more"))
    apart = F.filter("_more", lambda m: ~F.exists("_exact", lambda e: (e["start"] < m["end"]) & (m["start"] < e["end"])))
    return found.select(*own, F.array_sort(F.concat("_exact", apart)).alias("personal"))


def masked(df: DataFrame, text_col: str = "text", judge: Judge | None = None) -> DataFrame:
    """``df`` with each personal span of the text replaced by its kind, like ``[EMAIL]``.

    Of overlapping spans the first is replaced, and what others add to it is
    removed.  Null texts stay null.
    """

    def step(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        between = F.substring(text_col, done["at"] + 1, start - done["at"])
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["text"], between, mark).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, F.lit(2**31 - 1)))
    text = F.when(F.size("personal") > 0, F.aggregate("personal", start, step, rest)).otherwise(F.col(text_col))
    return personal_spans(df, text_col, judge).withColumn(text_col, text).select(*df.columns)

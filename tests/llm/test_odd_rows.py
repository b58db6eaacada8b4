"""Every operator on small made-up tables: nulls, repeats, empty tables, clashing names."""

import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundledger.llm import exact_copies, near_copies, packing, page_text, personal_data, quality, spot_signatures, toxicity, url_filter
from fundledger.llm.byte_bpe import read_definition

LONG = " ".join(f"word{i}" for i in range(4000))
ROWS = [
    (1, LONG),
    (2, LONG + " end"),
    (3, None),
    (4, ""),
    (5, " \n "),
    (6, "one two three"),
    (6, "one two three"),
    (7, "ONE two three"),
    (None, "one two three"),
    (9, "x" * 50_000),
    (10, "1 " * 20_000),
]


@pytest.fixture
def docs(spark):
    # Extra columns clash with names that operators use themselves.
    return spark.createDataFrame([(i, t, 0, "k") for i, t in ROWS], "doc_id bigint, text string, length int, kept string")


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, length int, kept string")


def test_near_copies(docs, none):
    got = sorted(map(tuple, near_copies.near_copies(docs).collect()), key=str)
    assert len(got) == len(ROWS)
    groups = {(r[0], r[2]) for r in got}
    assert {(1, 1), (2, 1), (6, 6), (7, 6), (3, 3), (4, 4), (5, 5), (None, None)} <= groups
    assert near_copies.near_copies(none).count() == 0


def test_exact_copies(docs, none):
    rows = exact_copies.exact_copies(docs, keep="largest").collect()
    assert len(rows) == len(ROWS)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows if r.doc_id in (3, 4, 5, 6, None)} == {(3, 4, 2), (4, 4, 2), (5, 5, 1), (6, 6, 3), (None, 6, 3)}
    assert exact_copies.without_exact_copies(docs).count() == 8
    assert exact_copies.exact_copies(none).count() == exact_copies.without_exact_copies(none).count() == 0


def test_packing_places_every_token_once(docs, none):
    pieces = packing.cut_pieces(docs, F.col("text"), read_definition(), 64, end_id=0)
    placed = packing.pack_sequences(pieces, 64).toPandas()
    assert placed.length.between(1, 64).all()
    for _, own in placed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert (placed.ids.map(len) == 4 * placed.length).all()
    assert packing.pack_sequences(packing.cut_pieces(none, F.col("text"), read_definition(), 64, 0), 64).count() == 0


def test_local_search_empties_a_bin():
    # Best fit by decreasing length leaves 5 + 4 and two underfull bins; 3 bins of 12 hold all.
    lengths = [7, 6, 6, 5, 4, 4, 4]
    bins = packing.pack(lengths, 12)
    assert sorted(i for b in bins for i in b) == list(range(7)) and all(sum(lengths[i] for i in b) <= 12 for b in bins) and len(bins) == 3


def test_quality(docs, none):
    scores = {r.doc_id: r.quality_score for r in quality.with_quality(docs).collect()}
    assert scores[3] == scores[4] == scores[5] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert quality.with_quality(none).count() == 0


def test_personal_data(spark, docs, none):
    text = "Ann: ann@mail.example, 10.0.0.256 or 10.0.0.1; 4111 1111 1111 1111; +1 (555) 555-0100"  # made up
    judge = personal_data.train_judge(spark)
    one = spark.createDataFrame([(1, "é " + text), (2, None)], "doc_id int, text string")
    spans, empty = (r.personal for r in personal_data.personal_spans(one, judge=judge).orderBy("doc_id").collect())
    assert [(s.kind, ("é " + text)[s.start : s.end]) for s in spans if s.exact] == [
        ("email", "ann@mail.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")
    ]
    assert empty == []
    assert personal_data.masked(one, judge=judge).orderBy("doc_id").first().text == "é Ann: [EMAIL], 10.0.0.256 or [IP]; [CARD]; [PHONE]"
    assert personal_data.masked(docs, judge=judge).columns == docs.columns
    assert personal_data.masked(docs, judge=judge).count() == len(ROWS) and personal_data.personal_spans(none, judge=judge).count() == 0


def test_labelled_texts_are_shuffled_once(spark, docs):
    labels = spark.createDataFrame([(1, 0), (3, 1), (6, 1), (6, 1), (7, 1), (9, 0), (9, 1), (None, 0), (99, 1)], "doc_id bigint, label int")
    found = toxicity.labelled_texts(docs, labels)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("formatted")
    shuffles = [node for node in plan.getvalue().split("\n\n") if ") Exchange\n" in node]
    # The first text of each checksum is called first in the plan.
    assert sum("text#" in node or "first#" in node for node in shuffles) == 1
    expected = [(LONG, 0), ("one two three", 1), ("ONE two three", 1), ("x" * 50_000, 0), ("x" * 50_000, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_toxicity_finds_misspelled_words_and_spares_quotation(spark, docs, none):
    # "grobbel" is an invented insult.
    rows = [(f"you are a grobbel number {i}", 1) for i in range(20)] + [(f"the weather is fine on day {i}", 0) for i in range(80)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    texts = ["what a grobbel", "what a grobel", 'he was said to be a "grobbel" yesterday', "what a day", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    exact, misspelled, quoted, clean, null = (r.toxicity for r in toxicity.with_toxicity(asked, labelled).orderBy("doc_id").collect())
    assert exact >= misspelled > 0.5 > quoted >= clean == null
    assert toxicity.with_toxicity(docs, none.select("text", F.lit(1).alias("label"))).filter("toxicity > 0").count() == 0


def test_toxic_words_of_a_small_language_are_learned(spark):
    # "grobbel" and "zumpfel" are invented insults; the second stands in 2 % of the toxic texts.
    rows = [(f"you are a grobbel number {i}", 1) for i in range(400)] + [(f"ein zumpfel mit nummer {i}", 1) for i in range(8)]
    rows += [(f"the weather is fine on day {i}, das wetter mit sonne", 0) for i in range(1200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert lexicon.weight("grobbel") == lexicon.weight("zumpfel") == 1 and lexicon.weight("weather") == 0


def test_copies_of_a_long_toxic_text_do_not_displace_insults(spark):
    # "zumpfel" is an invented insult; the long text holds 300 invented words of its own.
    own = " ".join("".join("abcdefghij"[int(d)] for d in f"{i:03}") * 2 for i in range(300))
    rows = [(own, 1)] * 50 + [(f"you are a zumpfel number {i}", 1) for i in range(20)] + [(f"the weather is fine on day {i}", 0) for i in range(200)]
    asked = spark.createDataFrame([(1, "what a zumpfel"), (2, own.split()[0])], "doc_id int, text string")
    insult, harmless = (r.toxicity for r in toxicity.with_toxicity(asked, spark.createDataFrame(rows, "text string, label int")).orderBy("doc_id").collect())
    assert insult > 0.7 > 0.5 > harmless


def test_urls(spark):
    urls = [None, "", "nothing", "http://", "HTTPS://A.Example.ORG/en/1?x#y", "https://example.org/en/1/2", "http://example.org?/en/", "https://casino-bets.net/bonus"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit(9))
    rules = {"org/": "allow", "example.org/en/1": "block"}
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(df, rules).orderBy("page_id").collect()]
    assert got[:4] == [("", "", None, "allow")] * 4
    assert got[4] == ("a.example.org", "/en/1", "example.org/en/1", "block") and got[5][3] == "block"
    assert got[6][:3] == ("example.org", "", None) and got[7][3] == "block"


def test_urls_of_sites_outside_the_training_table(spark):
    ordinary = "github.com/numpy/numpy linkedin.com/in/ann bestbuy.com/shop www.adidas.com/us/men www.freebsd.org/ports www.essex.ac.uk/courses".split()
    unwanted = "mycasino24.com/play cheapviagra.shop/order torrentz-crack.com/get".split()
    df = spark.createDataFrame([(f"https://{u}",) for u in ordinary + unwanted], "url string")
    verdicts = {r.url.removeprefix("https://"): r.verdict for r in url_filter.judged(df, {}).collect()}
    assert verdicts == dict.fromkeys(ordinary, "allow") | dict.fromkeys(unwanted, "block")


def test_page_text(spark):
    notice = "<div class='x'>Always the same words</div>"
    page = "<html><head><title>T</title></head><body><nav>Menu</nav>{n}<article><h1>A &amp; B</h1><p>Some <b>bold</b>\n text {i}<p>More</article><div class='comments'><p>Hi</p></div>"
    rows = [(i, "http://h.example/a", page.format(n=notice, i=i)) for i in range(12)] + [(98, None, None), (99, "http://h.example/b", "")]
    got = {r.page_id: r.main_text for r in page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3] == "A & B Some bold text 3 More" and got[98] == got[99] == "" and len(got) == 14


@pytest.mark.parametrize(
    "html, text",
    [
        ("<body class='no-sidebar'><article><p>Words</p></article></body>", "Words"),
        ("<article class='post comments-open'><h1>Title</h1><p>Words</p></article>", "Title Words"),
        ("<body><form id='aspnetForm'><nav>Menu</nav><h1>Title</h1><p>Words</p></form></body>", "Title Words"),
        ("<article><div class='article-header'><h1>Title</h1></div><p>Words</p></article>", "Title Words"),
        ("<div class='entry-header'><h1>Title</h1></div><p>Words</p>", "Title Words"),
        ("<div class='domain'><header>Site</header></div><article><p>Words</p></article>", "Words"),
        ("<article><p>Words</p></article><form><label>Search</label></form>", "Words"),
        ("<article><p>Words</p></article><div class='post-comments'><p>Hi</p></div><div class='left-sidebar'>Links</div>", "Words"),
        ("<form><label>Search</label></form>", ""),
    ],
)
def test_whole_class_names_and_forms_tell_surroundings(html, text):
    assert " ".join(t for _, _, t in page_text.page_blocks(html)) == text


def test_unique_pages_keep_their_text_among_copies(spark):
    page = "<body><div class='x'>Always the same words</div><div class='content'><p>{}</p></div></body>"
    rows = [(i, "http://h.example/a", page.format("Copied text")) for i in range(30)] + [(i, "http://h.example/b", page.format(f"Own text {i}")) for i in (30, 31)]
    got = {r.page_id: r.main_text for r in page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[30] == "Own text 30" and got[31] == "Own text 31" and got[0] == ""


def test_fingerprints(spark, docs):
    same, near, other = LONG.replace("word", "the w"), LONG.replace("word", "the w") + " the end is near", LONG.replace("word", "the v")
    f = spot_signatures.fingerprint
    assert f(same) == f(same) and spot_signatures.likeness(f(same), f(near)) > 0.99 and spot_signatures.likeness(f(same), f(other)) == 0
    assert f(None) == f("") == "0:"
    pairs = spot_signatures.similar_pairs(spark.createDataFrame([(1, same), (2, near), (3, other), (4, None)], "doc_id bigint, text string"))
    assert [(r.a, r.b) for r in pairs.collect()] in ([(1, 2)], [(2, 1)])


def test_near_copies_with_few_and_with_enough_anchors_are_alike(spark):
    # Made-up texts: one anchor in twelve words, and the same with one anchor less.
    words = [f"w{i}" for i in range(240)]
    enough = " ".join("the" if i % 12 == 0 else w for i, w in enumerate(words))
    few = enough.replace("the ", "one ", 1)
    a, b = map(spot_signatures.fingerprint, (enough, few))
    assert spot_signatures.likeness(a, b) == spot_signatures.likeness(b, a) > 0.95
    pairs = spot_signatures.similar_pairs(spark.createDataFrame([(1, enough), (2, few), (3, "other words")], "doc_id bigint, text string"))
    assert [{r.a, r.b} for r in pairs.collect()] == [{1, 2}]


def test_copies_are_members_of_similar_pairs(spark):
    same, near = LONG.replace("word", "the w"), LONG.replace("word", "the w") + " the end is near"
    docs = spark.createDataFrame([(5, same), (2, same), (9, same), (3, near), (None, near), (4, None), (6, "")], "doc_id bigint, text string")
    found = {(r.id, r.representative) for r in spot_signatures.representatives(docs).collect()}
    assert found == {(5, 2), (2, 2), (9, 2), (3, 3), (None, 3), (4, 4), (6, 4)}
    assert [{r.a, r.b} for r in spot_signatures.similar_pairs(docs).collect()] == [{2, 3}]


def test_shingles_count_words_between_ascii_spaces():
    assert len(near_copies.shingles("a b c d e f")) == 2 and len(near_copies.shingles("a b c")) == 1
    assert np.array_equal(near_copies.shingles("A b\tc d E f"), near_copies.shingles("a b c d e f"))

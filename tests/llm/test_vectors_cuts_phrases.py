"""Embedding groups, fill-in-the-middle texts and phrases against brute force, on made-up rows."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundledger.llm import embedding_copies, fill_in_middle, phrases


# ---------------------------------------------------------------- embeddings


def brute_groups(vectors, similarity=0.9):
    """Links and smallest reachable id of each (id, vector), by comparing all pairs."""
    usable = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    scaled = {i: v / np.abs(v).max() for i, v in usable.items()}
    unit = {i: v / np.linalg.norm(v) for i, v in scaled.items()}
    linked = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= similarity} for i in unit}
    out = {}
    for i, v in vectors:
        seen, todo = {i}, [i]
        while todo:
            new = linked.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(linked.get(i, ())), min(seen))
    return out


@pytest.mark.parametrize("strip", [2048, 16])
def test_embedding_groups_equal_brute_force(spark, monkeypatch, strip):
    monkeypatch.setattr(embedding_copies, "STRIP", strip)  # small strips cut the large group into many squares
    draw = np.random.default_rng(3)
    away = lambda v, cosine: cosine * v + np.sqrt(1 - cosine**2) * (lambda z: z / np.linalg.norm(z))((z := draw.normal(size=32)) - (z @ v) * v)
    base = [v / np.linalg.norm(v) for v in draw.normal(size=(40, 32))]
    rows = [*base, *(away(base[0], 0.97) for _ in range(80)), *(away(v, 0.93) for v in base[1:20]), *base[:5] * 3]
    vectors = [(1000 - i, [float(x) for x in v]) for i, v in enumerate(rows)]
    vectors += [(1, None), (2, []), (3, [0.0] * 32), (4, [float("nan")] * 32), (5, [None] * 32), (6, [1e200] * 32), (7, [1e-200] * 32), (8, [1.0] * 3)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").withColumn("unit", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_copies.embedding_copies(df).collect()}
    want = brute_groups([(i, v) for i, v in vectors])
    assert got == want and got[6] == got[7] == (1, 6)


def test_lattice_tables_find_pairs_at_the_threshold():
    draw = np.random.default_rng(4)
    x, z = draw.normal(size=(2, 4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (x * z).sum(axis=1, keepdims=True) * x
    y = 0.9 * x + np.sqrt(1 - 0.81) * z / np.linalg.norm(z, axis=1, keepdims=True)
    met = np.zeros(len(x), bool)
    for t in range(embedding_copies.TABLES):
        a, b = embedding_copies.cells(x, t), embedding_copies.cells(y, t)
        met |= (a[:, :1] == b).any(axis=1) | (b[:, :1] == a).any(axis=1)
    assert met.mean() > 0.98


def test_nearest_lattice_point_beats_all_its_neighbours():
    x = np.random.default_rng(5).normal(size=(500, 8)) * 3
    point = embedding_copies.nearest_point(x)
    assert ((2 * point) % 1 == 0).all() and (point.sum(axis=1) % 2 == 0).all()
    around = point[:, None] + embedding_copies.neighbours()
    assert (((x[:, None] - around) ** 2).sum(axis=2) >= ((x - point) ** 2).sum(axis=1)[:, None] - 1e-9).all()


def test_no_embeddings(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embedding_copies.embedding_copies(none).count() == 0
    nameless = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (None, None)], "vec_id bigint, embedding array<float>")
    assert sorted(r.n_links for r in embedding_copies.embedding_copies(nameless).collect()) == [0, 1, 1]


# --------------------------------------------------------- fill in the middle

TEXTS = [None, "", "a", "é", "<P> inside", "plain words only", "日本語のテキスト " * 900, "x\n\n y\tz" * 700, "😀" * 3000, "<S", "P>" * 5]


def plain_units(text, unit):
    if unit == "character":
        return list(text)
    pattern = r"[^\n]*\n|[^\n]+$" if unit == "line" else r"[ \t-\r]*[^ \t-\r]+[ \t-\r]*|[ \t-\r]+"
    found = re.findall(pattern, text)
    if unit == "word" and text[:1].isspace() and found:  # leading white space is a unit of its own
        lead = re.match(r"[ \t-\r]*", text).group()
        found = [lead, *([found[0][len(lead) :]] if found[0][len(lead) :] else []), *found[1:]]
    return found


@pytest.mark.parametrize("unit", fill_in_middle.UNITS)
def test_cuts_equal_plain_slices(unit):
    for text in filter(None, TEXTS):
        tree, whole = fill_in_middle.CutTree(text, unit), plain_units(text, unit)
        assert "".join(whole) == text and tree.units == len(whole)
        for k in {0, 1, len(whole) // 3, len(whole) - 1, len(whole), len(whole) + 1}:
            before = "".join(whole[:k])
            assert tree.cut(k) == (len(before.encode()), len(before))


def test_fill_in_middle_rows(spark):
    rows = [(100 * i + k, t) for i, t in enumerate(TEXTS) for k in range(12)] + [(None, "no id")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("output", F.lit(0))
    out = fill_in_middle.fill_in_middle(df).withColumn("back", fill_in_middle.restored(F.col("fim"))).collect()
    forms = Counter()
    for r in out:
        text, fim = r.text or "", r.fim
        digest = sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>"))
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (fim.n, fim.form, fim.output, r.back) == (len(text), form, want, text)
        assert (fim.prefix_chars, fim.middle_chars) == ((None, None) if plain else (a, b - a))
        forms[form] += 1
    assert len(out) == len(rows) and min(forms.values()) > 5
    assert fill_in_middle.fill_in_middle(df.limit(0)).count() == 0


# ------------------------------------------------------------------- phrases


def brute_collocations(rows, longest, least, inside, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {}
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(a, held.get(p[i : i + size], 0))
        scored = []
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * held.get(p, 0) < inside * a:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return out


@pytest.mark.parametrize("longest, slots", [(3, 1 << 22), (4, 1 << 22), (3, 8)])  # of few slots, many phrases share one
def test_collocations_equal_brute_force(spark, monkeypatch, longest, slots):
    monkeypatch.setattr(phrases, "HELD", 500)
    draw = np.random.default_rng(6)
    vocabulary = [*"the Cat sat on a Mat É ünd x1 -- # 日本".split(), "rare", "new york", "new york city."]
    rows = [(["en", "de", None][i % 3], " ".join(draw.choice(vocabulary, 30, p=np.arange(15, 0, -1) / 120)) + ["", ",\ta.b ", "\n"][i % 3]) for i in range(300)]
    rows += [("en", None), ("fr", ""), ("fr", " ... "), (None, "late words " * 12)]
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(5)
    got = {tuple(r) for r in phrases.collocations(df, longest=longest, top=40, slots=slots).collect()}
    assert got == brute_collocations(rows, longest, 10, 50, 40) and len(got) > 80


def test_no_texts_hold_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

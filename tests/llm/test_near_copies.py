"""Groups of near copies against brute force, on made-up texts."""

import numpy as np
import pytest

import corpus_pipeline
from fundledger.llm import near_copies
from fundledger.operators.components import connected_components
from tests.test_plans import plan_text


def brute_groups(texts, percent):
    words = [t.split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("percent", [80, 85])
def test_many_half_alike_copies_are_grouped_as_by_brute_force(spark, percent):
    """Copies of one text that mostly differ by a little too much to be linked with each other."""
    draw = np.random.default_rng(9)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for share in draw.uniform(0.0, 0.03, 250):
        texts.append(" ".join(f"x{draw.integers(10**6)}" if draw.random() < share else w for w in base[: draw.integers(270, 300)]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(df, percent=percent).collect()}
    want = brute_groups(texts, percent)
    assert got == want and 5 < len(set(want.values())) < 245


def test_sets_differ_in_at_least_as_many_shingles_as_parity_bits():
    draw = np.random.default_rng(4)
    for size in (0, 1, 40, 3000):
        for changed in (0, 1, 7, 900):
            values = np.unique(draw.integers(0, 2**64, size + changed, dtype=np.uint64))
            bits = near_copies._parities(values) ^ near_copies._parities(values[: len(values) - changed])
            differ = sum(int(x).bit_count() for x in bits.view(np.uint64))
            assert differ <= changed and (differ > 0 or changed == 0)


def test_no_table_is_collected_on_the_driver_for_a_join(spark):
    docs = spark.createDataFrame([(i, f"a b c d e {i % 3}") for i in range(9)], "doc_id bigint, text string")
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")
    groups = connected_components(edges.select(edges.src.alias("id")), edges)
    for df in (near_copies.near_copies(docs), groups):
        assert "SortMergeJoin" in plan_text(df) and "Broadcast" not in plan_text(df)


def test_dropping_near_copies_collects_no_table_on_the_driver(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i")], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert "Broadcast" not in plan_text(kept)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]

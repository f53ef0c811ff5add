"""Near-duplicate groups against exact comparison of all pairs, on made-up texts."""

import random

import numpy as np

from wattlake.llm.near_duplicates import (dart_signatures, near_duplicate_groups, without_near_duplicates,
                                          word_shingles)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2 ** 63, 900).astype(np.uint64)
    one, two = rng.uniform(0.1, 3.5, 600), rng.uniform(0.1, 3.5, 600)
    a, b = np.zeros(900), np.zeros(900)
    a[:600], b[300:] = one, two
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    signs = dart_signatures([items[:600], items[300:]], [one, two], coordinates=4096)
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.03
    plain = dart_signatures([items[:800], items[100:]], coordinates=4096)
    assert abs((plain[0] == plain[1]).mean() - 7 / 9) < 0.03


def made_up():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(rng.randint(30, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["one two", "one two", "one  two", None, "", " \n", "", "x " * 3000, "x " * 4000]
    return texts


def exact_groups(texts):
    sets = [set(word_shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_match_all_pairs(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == exact_groups(texts)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_links_between_members_of_a_template(spark):
    """Pages of one template, any two just too different, and pairs of them just similar enough."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    template, texts = words(260), []
    for _ in range(150):
        own = words(34)
        texts += [" ".join(template + own), " ".join(template + own[:10] + words(24))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == exact_groups(texts)
    assert len(set(got.values())) == 150


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, "other words"), (None, None), (9, None)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.group_id or 0) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (0, 0), (0, 4), (4, 4), (4, 4), (9, 9)]
    assert without_near_duplicates(docs).where("doc_id = 4").count() == 1
    assert near_duplicate_groups(docs.limit(0)).count() == 0

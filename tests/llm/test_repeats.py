"""Removal of repeats against a plain count of all strings, on made-up texts."""

import random

from wattlake.llm.repeats import maximal_repeats, without_repeats


def plain(texts, least=200):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for i in range(len(text) - least + 1):
            seen[text[i:i + least]] = seen.get(text[i:i + least], 0) + 1
    for text in data:
        gone = [False] * len(text)
        for i in range(len(text) - least + 1):
            if seen[text[i:i + least]] > 1:
                gone[i:i + least] = [True] * least
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs


def made_up():
    rng = random.Random(4)
    new = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [new(n) for n in (150, 199, 200, 230, 600, 1500)]
    texts = [None, "", "short", new(199), "x" * 900, "x" * 450 + new(300), "ab" * 300]
    for _ in range(60):
        parts = [rng.choice([new(rng.randint(0, 400)), rng.choice(shared),
                             rng.choice(shared)[rng.randint(0, 100):]]) for _ in range(rng.randint(1, 5))]
        texts.append("".join(parts))
    return texts + texts[10:12] + [texts[12][:-1] + "!"]


def test_bytes_removed(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kept long")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(docs).collect()}
    for i, expected in enumerate(plain(texts)):
        assert got[i] == expected, (i, got[i][1:], expected[1:])
    assert without_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats():
    found = {(n, tuple(sorted(at))) for n, at in maximal_repeats([b"xabcabcy", b"zabcaq"], 3).groups()}
    assert found == {(4, ((0, 1), (1, 1))), (3, ((0, 1), (0, 4), (1, 1)))}


def test_sorting_in_parts_changes_nothing():
    rng = random.Random(7)
    pieces = [bytes(rng.choices(b"ab", k=60)) for _ in range(30)]
    groups = lambda at_once: sorted((n, tuple(sorted(at))) for n, at in maximal_repeats(pieces, 6, at_once).groups())
    assert groups(10 ** 6) == groups(7) == groups(1) and len(groups(7)) > 50

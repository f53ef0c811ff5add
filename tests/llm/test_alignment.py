"""Token alignment against a plain comparison of byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from wattlake.llm import alignment


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE)


# Made-up texts: accents, scripts without spaces, control strings, long runs, a text one side changes.
TEXTS = [None, "", " ", "Hello world, hello tokens!", "naïve café 梦想成真 𝄞𝄞", "a\n\n\t b  c", "<s></s><|endoftext|>",
         "9f3ac" * 300, "x" + " " * 5000 + "y", "has ▁ in it", "Hello world, hello tokens!", "\u0000\x7f é", "क्षि น้ำ"]


def plain(texts, paths):
    """Links by comparing the byte ranges of all tokens."""
    (encode_a, bytes_a), (encode_b, bytes_b) = alignment.byte_level_tokens(paths[0]), alignment.piece_tokens(paths[1])
    found = []
    for text in texts:
        a, b = (encode_a([" " + text])[0], encode_b([text])[0]) if text else ([], [])
        cut = lambda ids, table: np.cumsum([len(table[i]) for i in ids]).tolist()
        if any(b"".join(table[i] for i in ids) != (" " + text if text else "").encode() for ids, table in ((a, bytes_a), (b, bytes_b))):
            a, b = [], []
        ends_a, ends_b = cut(a, bytes_a), cut(b, bytes_b)
        shared = sorted(set(ends_a) & set(ends_b))
        groups = [([i for i, e in zip(a, ends_a) if low < e <= high], [i for i, e in zip(b, ends_b) if low < e <= high])
                  for low, high in zip([0, *shared], shared)]
        found.append((a, b, groups, Counter((i, j) for one, two in groups for i in one for j in two)))
    docs = Counter(pair for *_, links in found for pair in links)
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    for a, b, groups, links in found:
        text = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        yield (len(a), len(b), len(groups), sum(links.values()), sum(n for p, n in links.items() if docs[p] == best[p[0]]),
               sum(n * docs[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if a else "")


def test_digests_against_plain_ranges(spark, paths):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, links string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_digests(df, *paths).collect()}
    assert got == dict(enumerate(plain(TEXTS, paths)))
    assert sorted(i for i, r in got.items() if not r[0]) == [0, 1, 9]
    assert alignment.alignment_digests(df.limit(0), *paths).count() == 0


def test_repeated_rows_and_null_ids(spark, paths):
    df = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    got = alignment.alignment_digests(df, *paths).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in got) == [(0, 2, 6), (1, 2, 6), (1, 2, 6)]


def test_tokens_and_groups_cover_the_text(spark, paths):
    text = "Un été à Paris: 12,5 °C"
    (row,) = alignment.align_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), *paths).collect()
    for path, read, ids, ends in ((paths[0], alignment.byte_level_tokens, row.a_ids, row.a_ends),
                                  (paths[1], alignment.piece_tokens, row.b_ids, row.b_ends)):
        table = read(path)[1]
        assert b"".join(table[i] for i in ids).decode() == " " + text and ends[-1] == len(ids)


def test_links_of_large_groups_are_folded(monkeypatch):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 9, 60), rng.integers(0, 9, 80)
    a_ends, b_ends, groups = np.array([1, 3, 50, 51, 60]), np.array([2, 3, 60, 70, 80]), np.array([2, 0, 3])
    text = np.repeat([0, 1, 2], groups)
    expected = Counter((k, i, j) for k, s, e, t, f in zip(text, [0, *a_ends], a_ends, [0, *b_ends], b_ends)
                       for i in a[s:e].tolist() for j in b[t:f].tolist())
    aligned = alignment.Aligned(a, b, np.array([3, 0, 57]), np.array([3, 0, 77]), groups, a_ends, b_ends)
    for most in (1, 10, 1000, 1 << 22):
        monkeypatch.setattr(alignment, "LINKS_AT_ONCE", most)
        pairs, times = alignment.linked_ids(aligned)
        assert {(p >> 34, p >> 17 & 131071, p & 131071): n for p, n in zip(pairs.tolist(), times.tolist())} == expected


def test_ids_are_those_of_the_tokenizer_file(paths):
    import tokenizers
    own = tokenizers.Tokenizer.from_file(paths[0])
    own.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert alignment.byte_level_tokens(paths[0])[0](texts) == [own.encode(t, add_special_tokens=False).ids for t in texts]

"""Align the tokens that two tokenizers make of one text.

Both tokenizers cut the same bytes, so their tokens can be compared by where they end.
A galloping intersection of the two sorted lists of ends finds the offsets at which
both end a token. These cut the text into groups: the smallest stretches that whole
tokens of either side cover. The tokens of a group are linked, and the number of
documents that link two ids tells which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.galloping import intersect
from wattlake.llm.texts import map_texts
from wattlake.session import read_table, scratch_path

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern's recursion does not stand white space much longer than this.
LONG_SPACE = re.compile(r"\s{1000}")

# Links are listed this many at a time.
LINKS_AT_ONCE = 1 << 20

# Ids of either vocabulary fit into this many bits.
ID_BITS = 17
LAST_ID = (1 << ID_BITS) - 1

Encoder = Callable[[list[str]], list[list[int]]]


@cache
def byte_level_tokens(path: str) -> tuple[Encoder, list[bytes]]:
    """The encoder of a byte-level BPE file, and the bytes of each of its tokens.

    Special tokens have no meaning inside a text. Ids are ranks, so the fast encoder
    can merge by them; texts that it cannot split are left to the file's own tokenizer.
    """
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    # Byte-level files write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in ids.items()}
    fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cache
    def own() -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(texts: list[str]) -> list[list[int]]:
        return [own().encode(t, add_special_tokens=False).ids if LONG_SPACE.search(t) else fast.encode_ordinary(t)
                for t in texts]

    table = [b""] * (max(ids.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return encode, table


@cache
def piece_tokens(path: str) -> tuple[Encoder, list[bytes]]:
    """The encoder of a piece model, and the bytes of each of its tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(pieces)]
    return lambda texts: model.encode(texts, num_threads=1), table


@dataclass
class Aligned:
    """The tokens of some texts, one text after the other, and where their groups end.

    ``n_a`` and ``n_b`` are the numbers of tokens of each text, ``groups`` that of its
    groups, ``a_ends`` and ``b_ends`` the numbers of tokens up to the end of each group."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    groups: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def aligner(byte_path: str, piece_path: str) -> Callable[[list[str | None]], Aligned]:
    """The function that aligns a list of texts."""
    (encode_a, bytes_a), (encode_b, bytes_b) = byte_level_tokens(byte_path), piece_tokens(piece_path)
    sizes_a, sizes_b = (np.array([len(t) for t in table], np.int64) for table in (bytes_a, bytes_b))

    def align(texts: list[str | None]) -> Aligned:
        spaced = [" " + t if t else "" for t in texts]
        a, b = encode_a(spaced), encode_b([t or "" for t in texts])
        for i, text in enumerate(spaced):  # byte-level tokens always hold the text's own bytes
            if b"".join(map(bytes_b.__getitem__, b[i])) != text.encode():
                a[i], b[i] = [], []
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in ((a, n_a), (b, n_b)))
        # Joined, the texts are one: each ends where both sides end a token.
        both_a, both_b = intersect(np.cumsum(sizes_a[flat_a]), np.cumsum(sizes_b[flat_b]))
        groups = np.bincount(np.searchsorted(np.cumsum(n_a), both_a, side="right"), minlength=len(texts))
        return Aligned(flat_a, flat_b, n_a, n_b, groups, both_a + 1, both_b + 1)

    return align


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values, pa.int32()))


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``docs`` with the tokens of ``text`` by two tokenizers and the groups they form.

    ``a_ids`` and ``b_ids`` are the tokens of a space and the text. Group g holds those
    after the first ``a_ends[g-1]`` and ``b_ends[g-1]`` up to the first ``a_ends[g]`` and
    ``b_ends[g]``. All four are empty for null and empty texts, and for texts that the
    piece model changes. Columns with these names are replaced; repeated rows are kept.
    """
    def start():
        align = aligner(byte_path, piece_path)

        def rows(texts: list[str | None]) -> list[pa.Array]:
            t = align(texts)
            before = [np.repeat(np.cumsum(n) - n, t.groups) for n in (t.n_a, t.n_b)]
            return [_lists(t.a, t.n_a), _lists(t.b, t.n_b), _lists(t.a_ends - before[0], t.groups),
                    _lists(t.b_ends - before[1], t.groups)]
        return rows

    return map_texts(docs, "text", "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>", start)


def linked_ids(t: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked ids of each text, as ``text << 2 * ID_BITS | a << ID_BITS | b`` in
    order, and how often each is linked."""
    n_a, n_b = np.diff(t.a_ends, prepend=0), np.diff(t.b_ends, prepend=0)
    text = np.repeat(np.arange(len(t.groups)), t.groups) << 2 * ID_BITS
    made = np.cumsum(n_a * n_b)
    found, times, first = [], [], 0
    while first < len(made):
        before = made[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(made, before + LINKS_AT_ONCE, side="right")))
        if end == first + 1:  # a group that may be of any size: its distinct ids
            (ids_a, held_a), (ids_b, held_b) = (np.unique(ids[e[first] - n[first]:e[first]], return_counts=True)
                                                for ids, e, n in ((t.a, t.a_ends, n_a), (t.b, t.b_ends, n_b)))
            found.append((text[first] | ids_a[:, None] << ID_BITS | ids_b).reshape(-1))
            times.append((held_a[:, None] * held_b).reshape(-1))
        else:
            # Each token of a faces the tokens of b in its group.
            group = np.repeat(np.arange(first, end), n_a[first:end])
            tokens = text[group] | t.a[t.a_ends[first] - n_a[first]:t.a_ends[end - 1]] << ID_BITS
            facing = n_b[group]
            last = np.cumsum(facing)
            pairs = np.repeat(tokens, facing) | t.b[np.repeat(t.b_ends[group] - last, facing) + np.arange(last[-1])]
            distinct, n = np.unique(pairs, return_counts=True)
            found.append(distinct)
            times.append(n)
        first = end
    if len(found) < 2:
        return (found[0], times[0]) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    distinct, at = np.unique(np.concatenate(found), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(times)).astype(np.int64)


def group_digests(t: Aligned) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    n_a, n_b = np.diff(t.a_ends, prepend=0), np.diff(t.b_ends, prepend=0)
    written = np.empty(len(t.a) + len(t.b), np.int64)
    sign_a, sign_b = np.zeros(len(t.a), np.int64), np.zeros(len(t.b), np.int64)
    sign_a[t.a_ends - 1], sign_b[t.b_ends - 1] = 1 << ID_BITS, 2 << ID_BITS
    written[np.arange(len(t.a)) + np.repeat(t.b_ends - n_b, n_a)] = t.a + sign_a
    written[np.arange(len(t.b)) + np.repeat(t.a_ends, n_b)] = t.b + sign_b
    table, digests, first = _signed_ids(), [], 0
    for size in (t.n_a + t.n_b).tolist():
        text = b"".join(map(table.__getitem__, written[first:first + size].tolist()))
        digests.append(hashlib.sha256(text[:-1]).hexdigest() if size else "")
        first += size
    return digests


@cache
def _signed_ids() -> list[bytes]:
    """Every id with the sign that follows it: inside a side, after a side, after a group."""
    return [f"{i}{sign}".encode() for sign in ",|;" for i in range(1 << ID_BITS)]


def text_links(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``docs`` with the numbers of tokens, groups and links of ``text``, the digest of its
    groups, and ``links``: each pair of ids ``a`` and ``b`` that its groups link, ``n`` times."""
    def start():
        align = aligner(byte_path, piece_path)

        def rows(texts: list[str | None]) -> list[pa.Array]:
            t = align(texts)
            pairs, times = linked_ids(t)
            held = pa.StructArray.from_arrays([
                pa.array(pairs >> ID_BITS & LAST_ID, pa.int32()), pa.array(pairs & LAST_ID, pa.int32()),
                pa.array(times, pa.int32())], ["a", "b", "n"])
            ends = np.searchsorted(pairs, np.arange(len(texts) + 1) << 2 * ID_BITS)
            made = np.diff(np.append(0, np.cumsum(times))[ends])
            return [*(pa.array(n, pa.int64()) for n in (t.n_a, t.n_b, t.groups, made)), pa.array(group_digests(t)),
                    pa.ListArray.from_arrays(ends.astype(np.int32), held)]
        return rows

    return map_texts(docs, "text", "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                     "links array<struct<a: int, b: int, n: int>>", start).drop("text")


def id_counts(linked: DataFrame) -> DataFrame:
    """``a``, ``b``, ``docs`` and ``best``: how many texts link two ids, and whether no other
    id is linked with ``a`` in more."""
    counts = (linked.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
              .agg(F.count("*").alias("docs")))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which tells Spark its size."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def alignment_digests(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the columns of ``text_links`` but
    the links, ``n_best``, how many links are with an id that their ``a`` is linked with in
    most texts, and ``count_sum``, the sum over all links of the texts that have them.

    Null and empty texts, and those that a tokenizer changes, have zeros. Repeated rows
    count as texts of their own, null ids are kept, and other columns don't matter.
    """
    rows = text_links(docs.select("doc_id", "text"), byte_path, piece_path)
    linked = _written(rows.withColumn("row", F.monotonically_increasing_id()), "linked-ids")
    counts = _written(id_counts(linked), "id-counts")
    sums = (linked.select("row", F.explode("links").alias("link")).select("row", "link.*").join(counts.hint("merge"), ["a", "b"])
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("n") * F.col("docs")).alias("count_sum")))
    return linked.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, folder: str, tokenizers_dir: str | None = None) -> DataFrame:
    """The alignment of every document, with the tokenizers in ``TOKENIZER_DIR``."""
    found = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return alignment_digests(read_table(spark, folder, "documents"), os.path.join(found, BYTE_FILE),
                             os.path.join(found, PIECE_FILE))

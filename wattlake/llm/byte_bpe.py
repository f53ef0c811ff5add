"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The split pattern is not run as a regular expression. Every code point gets a
symbol (letter, number, white space, ... with what must be known of the next
ones), each symbol is a transition function of a small automaton, and because
composing functions is associative, the automaton's state before every
character comes from a scan over whole arrays. The slices between boundaries go
through pair merging, cached by slice.

The pattern, as common rank files state it::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wattlake.llm.texts import map_texts
from wattlake.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers that Unicode 16.0 added; the standard library's tables end at 15.1.
NEW_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3),
               (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389),
               (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
               (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
               (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
               (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139),
               (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
BREAK = 0x110000  # stands between texts; no code point

# Symbols: letter, number, other, apostrophe before a one- or two-letter ending,
# a space that joins the next word, the last other white space of a run, white
# space before white space or the end, and the break between texts.
LETTER, NUMBER, OTHER, ENDING1, ENDING2, JOIN, LAST, SPACE, CUT = range(9)
# States: a piece that cannot go on, runs of a class, after a joining space, and
# one or two letters of an ending to come.
DONE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, JOINED, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if symbol == CUT:
        return DONE, True
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return DONE, False
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE: IN_SPACE}
    if symbol in (ENDING1, ENDING2):
        if state in (IN_OTHER, JOINED):
            return IN_OTHER, False
        return (ONE_MORE if symbol == ENDING1 else TWO_MORE), True
    if symbol in (JOIN, LAST):
        return (JOINED if symbol == JOIN else DONE), True
    return run[symbol], not (state == run[symbol] or state == JOINED and symbol != SPACE)


@cache
def _tables() -> tuple[np.ndarray, ...]:
    """Class of every code point; the symbols' functions, closed under
    composition: (composition, value at each state), and where pieces begin."""
    classes = np.full(BREAK + 1, OTHER, np.uint8)
    for point in range(BREAK):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            classes[point] = LETTER if kind == "L" else NUMBER
    for ranges, symbol in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            classes[first:last + 1] = symbol
    classes[WHITE_SPACE] = SPACE
    classes[BREAK] = CUT
    functions = [tuple(_step(s, symbol)[0] for s in range(8)) for symbol in range(9)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read
        for g in functions[:9]:
            both = tuple(g[x] for x in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    compose = np.array([[known[tuple(g[x] for x in f)] for g in functions] for f in functions])
    begins = np.array([[_step(s, symbol)[1] for symbol in range(9)] for s in range(8)])
    return classes, compose.astype(np.uint8), np.array(functions, np.uint8), begins


def _scan(steps: np.ndarray, compose: np.ndarray, width: int = 64) -> np.ndarray:
    """Compositions of all functions up to each place, by blocks of ``width``."""
    n = len(steps)
    rows = -(-n // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[:n] = steps
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = compose[grid[i - 1], grid[i]]
    if rows > 1:
        before = _scan(grid[-1], compose, width)[:-1]
        grid[:, 1:] = compose[before, grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(texts: list[str]) -> list[np.ndarray]:
    """For each text, the offsets in characters at which its pieces begin."""
    classes, compose, functions, begins = _tables()
    cut = b"\x00\x00\x11\x00"
    joined = cut + cut.join(t.encode("utf-32-le", "surrogatepass") for t in texts) + cut * 3
    points = np.frombuffer(joined, np.uint32)
    symbols = classes[points]
    follows, second = points[1:-1], points[2:]
    base = symbols[:-2].copy()
    body = (symbols[1:-1] != SPACE) & (symbols[1:-1] != CUT)
    space = symbols[:-2] == SPACE
    base[space & body] = LAST
    base[space & body & (points[:-2] == 0x20)] = JOIN
    quote = np.flatnonzero(points[:-2] == 0x27)
    a, b = follows[quote], second[quote]
    base[quote[np.isin(a, [*map(ord, "stmd")])]] = ENDING1
    two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
    base[quote[two]] = ENDING2
    upto = _scan(base, compose)
    state = np.zeros(len(base), np.uint8)
    state[1:] = functions[upto[:-1], DONE]
    starts = np.flatnonzero(begins[state, base])
    found, at = [], 1
    for text in texts:
        low, high = np.searchsorted(starts, (at, at + len(text)))
        found.append(starts[low:high] - at)
        at += len(text) + 1
    return found


class Merges(dict):
    """Token ids of pieces, merged on first use. ``trim`` bounds what is kept."""

    def __init__(self, ranks: dict[bytes, int], most: int = 200_000):
        super().__init__()
        # A pattern that takes any text whole leaves the library the pair merging only.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.most = most

    def __missing__(self, piece: str) -> list[int]:
        ids = self[piece] = self.merge(piece)
        return ids

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 text and a number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(texts: list[str], merges: Merges) -> Iterator[tuple[list[int], np.ndarray]]:
    """Each text's token ids and the character offsets of its pieces."""
    for text, starts in zip(texts, piece_starts(texts)):
        bounds = starts.tolist()
        pieces = map(text.__getitem__, map(slice, bounds, [*bounds[1:], len(text)]))
        yield list(chain.from_iterable(map(merges.__getitem__, pieces))), starts


def confirm(texts: list[str | None], ids: list[list[int]], tokens: dict[int, bytes]) -> None:
    """Fail unless the ids of every text decode to the text."""
    for text, own in zip(texts, ids):
        if b"".join(map(tokens.__getitem__, own)) != (text or "").encode():
            raise ValueError(f"token ids do not give their text back: {(text or '')[:80]!r}")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 offsets: bool = True, checked: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` and, with ``offsets``, ``piece_starts``: where in
    the text, in characters, each piece of the split pattern begins.

    A null text encodes as the empty one: no ids. Special tokens do not exist;
    their names are ordinary text. Columns of these names are replaced. With
    ``checked``, the ids are decoded again, and ids that do not give the text back
    end the job.
    """
    def start():
        merges = Merges(ranks)
        tokens = {rank: token for token, rank in ranks.items()} if checked else {}

        def rows(texts: list[str | None]) -> list[pa.Array]:
            merges.trim()
            found = list(encode([t or "" for t in texts], merges))
            if checked:
                confirm(texts, [ids for ids, _ in found], tokens)
            return [_lists([x[i] for x in found]) for i in range(1 + offsets)]
        return rows

    return map_texts(docs, text, "token_ids array<int>" + ", piece_starts array<int>" * offsets, start)


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that the token ids stand for (null: none)."""
    kept = [c for c in docs.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist()))
                         if row.is_valid else b"" for row in part.column(kept.index(ids))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*kept, "decoded"])

    docs = docs.select(*kept)
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("decoded", BinaryType())]))


def _lists(rows: list) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.fromiter(chain.from_iterable(rows), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_texts(docs.select("doc_id", "text"), ranks, offsets=False)
    return decode_ids(encoded.drop("text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, folder, "documents"))

"""Remove long passages that repeat anywhere in a corpus, with suffix arrays.

1. Anchors. In every stretch of ``LEAST`` bytes the 50-byte string of smallest
   hash is chosen; equal stretches choose equally. Only anchors whose hash occurs
   twice can lie in a repeat.
2. The surroundings of those anchors are dealt out by hash, so all copies of a
   stretch meet. There an enhanced suffix array (sorted suffixes and the common
   prefixes of neighbours) is scanned with a stack for its intervals. An interval
   whose occurrences follow different bytes is a maximal repeat, reported with
   all its occurrences.
3. The occurrences' bytes are cut out of the texts.

Equal texts are folded first: they repeat each other as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.texts import map_texts
from wattlake.session import read_table, scratch_path

LEAST, GRAM = 200, 50
BASE = 0x9E3779B97F4A7C15 | 1
PIECES = pa.schema([("bucket", pa.int64()), ("unit", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()),
                    ("piece", pa.binary())])


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every place on; built by doubling."""
    value, length, total, covered = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & length:
            if total is None:
                total = value
            else:
                n = len(data) - covered - length + 1
                total = total[:n] * np.uint64(BASE) + (value[covered:covered + n] ^ (value[covered:covered + n] >> np.uint64(29)))
            covered += length
        if covered == size:
            total = total[:len(data) - size + 1]
            return (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = value ^ (value >> np.uint64(32))
        value = mixed[:-length] * np.uint64(BASE) + value[length:] * np.uint64(0x94D049BB133111EB)
        length *= 2


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, edge: int) -> np.ndarray:
    """``pick`` over every run of ``width`` values, from prefixes and suffixes of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, edge, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).reshape(-1)
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return pick(behind[:n - width + 1], ahead[width - 1:n])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings that are smallest in some stretch."""
    if len(text) < LEAST:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    values, width = _hashes(np.frombuffer(text, np.uint8), GRAM), LEAST - GRAM + 1
    least = _sliding(values, width, np.minimum, 2 ** 64 - 1)
    wide = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(wide, width, np.maximum, 0) == values)
    return chosen.astype(np.int32), values[chosen].view(np.int64)


@dataclass
class Repeats:
    """Suffixes in sorted order, as piece and place, and the maximal repeats among
    them: the rows from ``first`` to before ``end`` share ``length`` bytes."""
    piece: np.ndarray
    place: np.ndarray
    length: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def longest(self) -> np.ndarray:
        """The longest maximal repeat at each suffix (0: none)."""
        result = np.zeros(len(self.piece), np.int64)
        for i in np.argsort(self.length, kind="stable"):
            result[self.first[i]:self.end[i]] = self.length[i]
        return result

    def groups(self) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Length and all occurrences of each maximal repeat."""
        for length, first, end in zip(self.length.tolist(), self.first, self.end):
            yield length, list(zip(self.piece[first:end].tolist(), self.place[first:end].tolist()))


def maximal_repeats(pieces: list[bytes], least: int = LEAST, at_once: int = 50_000) -> Repeats:
    """The strings of at least ``least`` bytes that occur more than once and that no
    longer string explains everywhere. About ``at_once`` suffixes are held at a time."""
    nothing = Repeats(*[np.zeros(0, int)] * 5)
    long = [i for i, piece in enumerate(pieces) if len(piece) >= least]
    if not long:
        return nothing
    data = np.frombuffer(b"".join(pieces[i] for i in long), np.uint8)
    ends = np.cumsum([len(pieces[i]) for i in long])
    begins = ends - [len(pieces[i]) for i in long]
    own = np.repeat(np.arange(len(long)), ends - begins)
    places = np.flatnonzero(np.arange(len(data)) + least <= ends[own])
    # Strings that occur once start no repeat, and where all occurrences follow
    # the same byte the repeat starts earlier: both stay out of the suffix array.
    _, kind, count = np.unique(_hashes(data, least)[places], return_inverse=True, return_counts=True)
    before = np.where(places > begins[own[places]], data[places - 1].astype(int), 256 + own[places])
    low, high = np.full(len(count), 2 ** 40), np.full(len(count), -1)
    np.minimum.at(low, kind, before)
    np.maximum.at(high, kind, before)
    kept = (count > 1)[kind] & (low < high)[kind]
    if not kept.any():
        return nothing
    # Suffixes of one interval begin alike, so some kinds at a time can be sorted.
    rows = np.flatnonzero(kept)
    rows = rows[np.argsort(kind[rows], kind="stable")]
    bounds = np.flatnonzero(np.diff(kind[rows])) + 1
    cuts = [0, *bounds[np.searchsorted(bounds, np.arange(at_once, len(rows), at_once)).clip(max=len(bounds) - 1)],
            len(rows)] if len(bounds) else [0, len(rows)]
    whole, parts, found = data.tobytes(), [], [np.zeros((0, 3), int)]
    for low, high in zip(cuts, cuts[1:]):
        part = rows[low:high]
        if len(part):
            suffixes = [whole[a:b] for a, b in zip(places[part].tolist(), ends[own[places[part]]].tolist())]
            order, intervals = _suffix_array(suffixes, before[part], least)
            parts.append(places[part[order]])
            found.append(intervals + [0, low, low])
    place = np.concatenate(parts)
    return Repeats(np.array(long)[own[place]], place - begins[own[place]], *np.concatenate(found).T)


def _suffix_array(suffixes: list[bytes], before: np.ndarray, least: int) -> tuple[list[int], np.ndarray]:
    """The suffixes' sorted order, and ``length, first, end`` of the maximal repeats
    in it, given the byte ``before`` each suffix."""
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    common = [_common(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:])]
    # Rows of an interval follow different bytes if any two neighbours do.
    changes = np.concatenate([[0], np.cumsum(np.diff(before[order]) != 0)]).tolist()
    found, stack = [], []  # open intervals: common prefix, first row
    for row, length in enumerate([*common, 0]):
        first = row
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            if changes[first] != changes[row]:
                found.append((shared, first, row + 1))
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return order, np.array(found, int).reshape(-1, 3)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _surroundings(places: str, text: str, into: int, remembered: int = 100_000):
    """For each anchor, the bytes that a stretch holding it can reach.

    Surroundings that a task has met before are not sent again: both places repeat
    each other from ``begin`` to ``end``, which is sent instead, and what matches
    the second matches the first. So a passage in very many texts reaches its group
    once a task. A task forgets what it met after ``remembered`` surroundings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[tuple[int, bytes], tuple[int, int]] = {}
        told = set()
        for batch in batches:
            for row in range(batch.num_rows):
                unit, data = batch.column("unit")[row].as_py(), (batch.column(text)[row].as_py() or "").encode()
                sent, known = [], []
                for anchor in sorted(batch.column(places)[row].as_py(), key=lambda p: p["place"]):
                    begin, end = max(0, anchor["place"] + GRAM - LEAST), min(len(data), anchor["place"] + LEAST)
                    piece, bucket = data[begin:end], anchor["hash"] % into
                    key = bucket, hashlib.blake2b(piece, digest_size=16).digest()
                    first = met.setdefault(key, (unit, begin))
                    if first == (unit, begin):
                        sent.append((bucket, unit, begin, end, piece))
                        continue
                    if key not in told:
                        told.add(key)
                        sent.append((first[0] % into, *first, first[1] + len(piece), None))
                    if known and begin <= known[-1][1]:
                        known[-1][1] = end
                    else:
                        known.append([begin, end])
                sent += [(unit % into, unit, begin, end, None) for begin, end in known]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*sent), PIECES.types)], schema=PIECES)
                if len(met) > remembered:
                    met.clear()
                    told.clear()
    return run


def _covered(group: pa.Table) -> pa.Table:
    """Ranges of bytes that repeats cover: those known before, and those found here."""
    known = group.filter(pc.is_null(group["piece"])).select(["unit", "begin", "end"]).rename_columns(
        ["unit", "first", "end"])
    group = group.filter(pc.is_valid(group["piece"]))
    units, begins = group["unit"].to_pylist(), group["begin"].to_pylist()
    # Pieces of one text overlap; joined, they are no repeats of each other.
    order, pieces, at = sorted(range(len(units)), key=lambda i: (units[i], begins[i])), [], []
    data = group["piece"].to_pylist()
    for i in order:
        if at and at[-1][0] == units[i] and begins[i] <= at[-1][1] + len(pieces[-1]):
            pieces[-1] += data[i][max(0, at[-1][1] + len(pieces[-1]) - begins[i]):]
        else:
            at.append((units[i], begins[i]))
            pieces.append(data[i])
    repeats = maximal_repeats(pieces)
    length = repeats.longest()
    text, begin = (np.array([a[i] for a in at], np.int64)[repeats.piece[length > 0]] for i in (0, 1))
    first = begin + repeats.place[length > 0]
    found = pa.table({"unit": pa.array(text), "first": pa.array(first.astype(np.int32)),
                      "end": pa.array((first + length[length > 0]).astype(np.int32))})
    return pa.concat_tables([known, found])


def repeated_spans(docs: DataFrame, per_bucket: int = 4000) -> DataFrame:
    """``unit, first, end``: byte ranges of the distinct texts that repeats cover.

    ``unit`` is ``xxhash64(text)``. Ranges may overlap. A text's own repeats count.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.xxhash64("text").alias("unit"), "text").where(F.octet_length("text") >= LEAST)

    def rows(texts: list[str]) -> list[pa.Array]:
        found = [anchors(t.encode()) for t in texts]
        ends = pa.array(np.cumsum([0, *(len(p) for p, _ in found)]).astype(np.int32))
        lists = [pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1)]
        return [pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(lists, ["place", "hash"]))]

    path = scratch_path(spark, "anchors")
    (map_texts(keyed, "text", "anchors array<struct<place: int, hash: long>>", lambda: rows)
     .select("unit", F.explode("anchors").alias("anchor")).select("unit", "anchor.*").write.parquet(path))
    every = spark.read.parquet(path)
    # Equal texts have equal units, so their anchors count once.
    shared = (every.groupBy(F.col("hash").alias("twice")).agg(F.min("unit").alias("a"), F.max("unit").alias("b"),
                                                             F.min("place").alias("c"), F.max("place").alias("d"))
              .where("a != b OR c != d").select("twice"))
    held = every.join(shared, F.hex("hash") == F.hex("twice")).select("unit", "place", "hash")
    places = held.groupBy("unit").agg(F.collect_set(F.struct("place", "hash")).alias("anchors")).withColumn(
        "n", F.size("anchors"))
    places_path = scratch_path(spark, "shared-anchors")
    places.write.parquet(places_path)
    places = spark.read.parquet(places_path)
    into = max(1, (places.agg(F.sum("n")).first()[0] or 0) // per_bucket)
    texts = keyed.join(places, "unit").select("unit", "text", "anchors").dropDuplicates(["unit"])
    pieces = texts.mapInArrow(_surroundings("anchors", "text", into),
                              "bucket long, unit long, begin int, end int, piece binary")
    return pieces.groupBy("bucket").applyInArrow(_covered, "unit long, first int, end int")


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and how many separate runs were removed."""
    kept, at, runs = [], 0, 0
    last = -1
    for first, end in sorted(spans):
        runs += first > last
        kept.append(text[at:max(at, first)])
        at, last = max(at, end), max(last, end)
    return b"".join([*kept, text[at:]]), runs


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that a string of 200 bytes covers which also starts anywhere
    else in the column ``text``. Null is the empty text; texts under 200 bytes
    stay as they are; equal texts of 200 bytes or more go entirely, repeated rows
    included. Other columns are kept; those with an added name are replaced.
    """
    names = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*names)
    copies = (docs.select(F.xxhash64("text").alias("same")).groupBy("same").count().where("count > 1")
              .select(F.col("same").alias("cut_unit"), F.array(F.struct(
                  F.lit(0).alias("first"), F.lit(2 ** 31 - 1).alias("end"))).alias("cut_spans")))
    spans = repeated_spans(docs).groupBy(F.col("unit").alias("cut_unit")).agg(
        F.collect_list(F.struct("first", "end")).alias("cut_spans"))
    all_spans = copies.union(spans.join(copies, "cut_unit", "left_anti"))
    joined = docs.join(all_spans, F.hex(F.xxhash64("text")) == F.hex("cut_unit"), "left").drop("cut_unit")
    joined = joined.withColumn("cut_input", F.struct("text", "cut_spans")).drop("cut_spans")

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def apply(column: pa.Array) -> pa.Array:
        rows = []
        for row in column:
            row = row.as_py()
            text = (row["text"] or "").encode()
            spans = row["cut_spans"] or [] if len(text) >= LEAST else []
            kept, runs = cut(text, [(s["first"], min(s["end"], len(text))) for s in spans])
            rows.append({"kept": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                         ("n_spans", pa.int64())]))

    return joined.withColumn("cut_output", apply("cut_input")).select(*docs.columns, "cut_output.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without long repeats: counts and a digest."""
    left = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Find groups of near-duplicate documents with DartMinHash signatures.

Texts are sets of five-word shingles. Hashed darts give each set a short
signature, whose bands are bucket keys. Inside a bucket, texts are not compared
with each other but with two leaders, the text that shares most buckets and one
drawn by a hash, and likewise among those that agree on the next band too. An
exact comparison of the shingles keeps the links of similarity 0.8 or more;
groups are the connected texts. So the work grows with the rows, not with the
square of a group. Copies of a text are folded before all that and never form pairs.

Links between two texts that are both no leader are then found exactly. Put in one
order, rare shingles first, two texts of similarity 0.8 share one of the first
ninth of the shorter text's shingles and the first fifth of the longer one's. Only
texts of different groups that do are compared. How rare a shingle is comes from a sketch of
the whole corpus; it decides how many texts are compared, never which links are found.

Bucket sizes and leaders are aggregated before the shuffle. Joins that give them
back to a bucket's rows go through an expression of the key, so that both sides
are shuffled anew and adaptive execution can split a bucket of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.texts import map_texts, slices, stored
from wattlake.session import read_table

SHINGLE, COORDINATES, ROWS = 5, 64, 4
SKETCH, SKETCH_PART = 1 << 20, 1 << 12


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    codes = pd.util.hash_array(np.array(words, object), categorize=False)
    found = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        found = _mix(found + codes[i:len(codes) - size + 1 + i])
    return np.unique(found)


def dart_signatures(elements: list[np.ndarray], weights: list[np.ndarray] | None = None,
                    coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` hashes for each weighted set of 64-bit elements.

    Darts fall at random, but alike in every set, on the plane of weight and
    time: a Poisson process over each element's unit strips of weight. A set
    sees the darts under its elements' weights. Each dart belongs to one
    coordinate, and the earliest there is the signature: two sets agree on it
    with the probability of their weighted Jaccard similarity. Only darts before
    a deadline are thrown, which for a set of total weight w is about
    (log(k) + 2) * k / w, so long sets cost little more than their elements;
    where a coordinate is still empty, the deadline is doubled.
    """
    result = np.zeros((len(elements), coordinates), np.uint64)
    if weights is None:
        weights = [np.ones(len(e), np.float32) for e in elements]
    total = np.array([w.sum() for w in weights])
    todo = np.flatnonzero(total > 0)
    reach = (np.log(coordinates) + 2) * coordinates
    while len(todo):
        strips = [np.ceil(weights[i]).astype(int) for i in todo]
        own = np.repeat(todo, [s.sum() for s in strips])
        element = np.concatenate([np.repeat(elements[i], s) for i, s in zip(todo, strips)])
        level = np.concatenate([np.arange(s.sum()) - np.repeat(np.cumsum(s) - s, s) for s in strips])
        covered = np.concatenate([np.repeat(weights[i], s) for i, s in zip(todo, strips)]) - level
        seed = _mix(element + np.uint64(0x9E3779B97F4A7C15) * (level.astype(np.uint64) + np.uint64(1)))
        time, deadline = np.zeros(len(seed)), (reach / total)[own]
        darts = []
        while len(seed):
            seed = _mix(seed + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
            soon = time < deadline
            seed, time, deadline, own, covered = (a[soon] for a in (seed, time, deadline, own, covered))
            dart = _mix(seed)
            under = (dart >> np.uint64(40)).astype(float) * 2.0 ** -24 < covered
            darts.append((own[under], dart[under], time[under]))
        own, dart, time = (np.concatenate(a) for a in zip(*darts))
        place = own * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
        order = np.lexsort((time, place))
        first = order[np.unique(place[order], return_index=True)[1]]
        result.reshape(-1)[place[first]] = dart[first] | np.uint64(1)
        todo = todo[(result[todo] == 0).any(1)]
        result[todo] = 0
        reach *= 2
    return result


def _give_back(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join one row per key to all rows of the key, however many these are."""
    groups = groups.withColumnRenamed(key, "_key")
    return rows.join(groups, F.hex(F.col(key)) == F.hex(F.col("_key"))).drop("_key")


def _rarity(docs: DataFrame) -> np.ndarray:
    """How many texts of the corpus hold the shingles of each of ``SKETCH`` hash values.

    Tasks count all their texts in one array each, and the arrays are added up in parts,
    so memory and what reaches the driver don't depend on the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SKETCH, np.int64)
        for batch in batches:
            for first, end in slices(batch.column(0), 1 << 20):
                shingles = [word_shingles(t) for t in batch.column(0).slice(first, end - first).to_pylist()]
                held += np.bincount((np.concatenate(shingles) % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
        yield from parts(dict(enumerate(held.reshape(-1, SKETCH_PART))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[part] = held.get(part, 0) + counts.values.to_numpy()
        yield from parts(held)

    def parts(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if held:
            counts = pa.ListArray.from_arrays(np.arange(len(held) + 1, dtype=np.int32) * SKETCH_PART,
                                              pa.array(np.concatenate(list(held.values()))))
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), counts], ["part", "held"])

    schema = "part int, held array<long>"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    found = np.zeros(SKETCH, np.int64)
    for row in rows:
        found[row["part"] * SKETCH_PART:(row["part"] + 1) * SKETCH_PART] = row["held"]
    return found


def _sign(docs: DataFrame, similarity: float) -> DataFrame:
    """``node``, the ``keys`` of its bands, its number of shingles ``size``, and the
    ``first`` of them, rare ones first, of which a similar text that is no longer must hold one."""
    n = COORDINATES // ROWS
    held = _rarity(docs)

    def first(shingles: np.ndarray) -> np.ndarray:
        count = held[(shingles % np.uint64(SKETCH)).astype(np.int64)]
        return shingles.view(np.int64)[np.lexsort((shingles, count))[:_reach(len(shingles), similarity)]]

    def rows(texts: list[str | None]) -> list[pa.Array]:
        shingles = [word_shingles(t) for t in texts]
        signature = dart_signatures(shingles).reshape(len(texts), n, ROWS)
        keys = np.zeros((len(texts), n), np.uint64)
        for i in range(ROWS):
            keys = _mix(keys + signature[:, :, i])
        keys = _mix(keys + np.arange(n, dtype=np.uint64)).view(np.int64)
        return [pa.array([k.tolist() if s.any() else [] for k, s in zip(keys, signature)], pa.list_(pa.int64())),
                pa.array([len(s) for s in shingles], pa.int32()),
                pa.array([first(s) for s in shingles], pa.list_(pa.int64()))]

    return map_texts(docs, "text", "keys array<long>, size int, first array<long>", lambda: rows).drop("text")


def _reach(size: int, share: float) -> int:
    """How many of ``size`` shingles to look at to meet one of any ``share`` of them."""
    return size - int(np.ceil(share * size - 1e-6)) + 1 if size else 0


def _bands(signed: DataFrame) -> DataFrame:
    """``node`` and its bucket keys, ``bucket`` and the finer ``closer``, one row a band."""
    n = COORDINATES // ROWS
    return signed.select("node", F.posexplode("keys").alias("band", "bucket"), "keys").select(
        "node", "bucket", F.xxhash64("bucket", F.element_at("keys", (F.col("band") + 1) % n + 1)).alias("closer"))


def _candidates(bands: DataFrame) -> DataFrame:
    """``node`` and ``leader``: each text of a bucket with the bucket's leader."""
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    shared = stored(_give_back(bands, sizes, "bucket"), "shared-buckets")
    central = shared.groupBy("node").agg(F.sum("held").alias("central"))
    ranked = shared.join(central, "node")
    pairs = []
    for key in ("bucket", "closer"):
        first = [F.max(F.struct("central", "node"))["node"],
                 F.max(F.struct(F.xxhash64("node", key), F.col("node")))["node"]]
        leaders = (ranked.groupBy(key).agg(F.array(*first).alias("leaders"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"))
        pairs.append(_give_back(ranked.select("node", key), leaders, key)
                     .select("node", F.explode("leaders").alias("leader")))
    return pairs[0].union(pairs[1]).where("node != leader").distinct()


def _links(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets have at least this Jaccard similarity."""
    nodes = stored(pairs.select("node").union(pairs.select(F.col("leader"))).distinct(), "compared-nodes")
    hashes = lambda texts: [pa.array([word_shingles(t).astype(np.uint32).view(np.int32) for t in texts],
                                     pa.list_(pa.int32()))]
    sets = stored(map_texts(docs.join(nodes, "node"), "text", "shingles array<int>", lambda: hashes)
                  .select("node", "shingles"), "compared-sets")
    both = (pairs.join(sets, "node")
            .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader"))
    common = F.size(F.array_intersect("shingles", "others"))
    return both.where(common >= similarity * (F.size("shingles") + F.size("others") - common)).select(
        "node", "leader")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that links lead to. Labels spread
    along links and then to what they point at until nothing changes."""
    links = stored(links, "links")
    links = stored(links.toDF("a", "b").union(links.select("leader", "node")).distinct(), "both-ways")
    labels = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("group"))
                    .withColumnRenamed("a", "node"), "labels")
    while True:
        near = _give_back(links.withColumnRenamed("b", "node"), labels, "node").groupBy("a").agg(
            F.min("group").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("group").alias("was"), F.least("group", "near").alias("group"))
        onward = labels.select(F.col("node").alias("group"), F.col("group").alias("next"))
        moved = stored(_give_back(spread, onward, "group").select(
            "node", "was", F.least("group", "next").alias("group")), "labels")
        labels = moved.select("node", "group")
        if moved.where("group != was").isEmpty():
            return labels


def _candidates_between(signed: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``leader``: all texts of different groups that can be similar.

    Groups that share a shingle are paired before their texts are, so that a large
    group costs nothing by itself."""
    # Similar texts share this part of their sizes' sum. At the first shingle they share,
    # each of them must have that many left, itself included.
    part = similarity / (1 + similarity)
    firsts = signed.select("node", "size", F.posexplode("first").alias("place", "shingle")).select(
        "node", "size", "shingle", (F.col("size") - F.col("place")).alias("left"))
    shared = stored(firsts.groupBy("shingle").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.max(F.col("left") - 2 * part * F.col("size")).alias("spare"))
        .where("low < high AND spare > -1e-6").select("shingle"), "shared-shingles")
    held_by = stored(firsts.join(shared, "shingle"), "shared-firsts")
    rows = stored(held_by.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")), "grouped-firsts")
    held = stored(rows.groupBy("shingle", "group").agg(
        F.max("left").alias("left"), F.min("size").alias("least"), F.max("size").alias("most")), "held-shingles")
    other = lambda table: table.select("shingle", *[F.col(c).alias(f"{c}_2") for c in table.columns if c != "shingle"])
    near = (held.join(other(held), "shingle").where("group < group_2")
            .where(F.least("left", "left_2") >= part * (F.col("least") + F.col("least_2")) - 1e-6)
            .where((F.col("most") >= similarity * F.col("least_2")) & (F.col("most_2") >= similarity * F.col("least")))
            .select("shingle", "group", "group_2"))
    pairs = near.join(rows, ["shingle", "group"]).join(other(rows), ["shingle", "group_2"])
    pairs = stored(pairs.where(
        (F.least("size", "size_2") >= similarity * F.greatest("size", "size_2"))
        & (F.least("left", "left_2") >= part * (F.col("size") + F.col("size_2")) - 1e-6)).select("node", "node_2").distinct(),
        "close-nodes")
    # Similar texts differ in so few shingles that their first ones must share at least so many.
    nodes = pairs.select("node").union(pairs.select("node_2")).distinct()
    firsts = stored(signed.select("node", "size", "first").join(nodes, "node"), "close-firsts")
    both = pairs.join(firsts, "node").join(firsts.toDF("node_2", "size_2", "first_2"), "node_2")
    alike = F.ceil(part * (F.col("size") + F.col("size_2")) - 1e-6)
    needed = F.least(F.size("first") - F.col("size"), F.size("first_2") - F.col("size_2")) + alike
    return both.where(F.size(F.array_intersect("first", "first_2")) >= needed).select(
        "node", F.col("node_2").alias("leader"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``group_id`` is the smallest id among the texts that links of at least
    ``similarity`` connect; a text without near-duplicates has its own. Equal
    texts always share a group. Texts under five words are one shingle. Null and
    blank texts resemble nothing: each row is its own group, as copies of each
    other carry no text to repeat. Rows with a null id are grouped with equal or
    similar texts that have one, and otherwise have a null group. Repeated rows
    are returned as often as they occur.
    """
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.select("doc_id", F.when(~blank, F.md5("text")).alias("copy"))
    copies = stored(keyed.where("copy IS NOT NULL").groupBy("copy").agg(F.min("doc_id").alias("node")), "copies")
    texts = docs.select(F.col("doc_id").alias("node"), "text").where(~blank & F.col("node").isNotNull())
    # All copies are signed where they lie, which costs less than to shuffle the texts.
    signed = stored(_sign(texts, similarity), "signed").join(copies.select("node"), "node", "left_semi")
    signed = stored(signed.dropDuplicates(["node"]), "signed-once")
    near = connected_groups(_links(texts, stored(_candidates(_bands(signed)), "candidates"), similarity))
    more = _links(texts, stored(_candidates_between(signed, near, similarity), "further-candidates"), similarity)
    group = lambda name: near.select(F.col("node").alias(name), F.col("group").alias(f"{name}_group"))
    joined = connected_groups(more.join(group("node"), "node", "left").join(group("leader"), "leader", "left").select(
        F.coalesce("node_group", "node").alias("node"), F.coalesce("leader_group", "leader").alias("leader")))
    groups = (copies.join(near, "node", "left").select("copy", F.coalesce("group", "node").alias("node"))
              .join(joined, "node", "left").select("copy", F.coalesce("group", "node").alias("group_id")))
    given = _give_back(keyed.where("copy IS NOT NULL"), groups, "copy").select("doc_id", "group_id")
    return given.union(keyed.where("copy IS NULL").select("doc_id", F.col("doc_id").alias("group_id")))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group, the one of smallest id.

    Rows without an id stay unless their text is that of a row with one. Of
    repeated rows with one id, one stays.
    """
    groups = near_duplicate_groups(docs, similarity).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("group_id").alias("group_id"), F.count("*").alias("n"))
    gone, twice = groups.where("doc_id != group_id").select("doc_id"), groups.where("n > 1").select("doc_id")
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    if twice.isEmpty():
        return kept
    again = kept.join(twice, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return kept.join(twice, "doc_id", "left_anti").select(*docs.columns).union(again)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

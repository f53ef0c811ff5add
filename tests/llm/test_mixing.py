"""The source mix against its rules, on small made-up rows."""

from pyspark.sql import functions as F

from wattlake.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def rows(spark):
    # Made-up documents: one large source, a small one, one without a name.
    data = [(i, "w " * (i % 17), "big", "x") for i in range(400)]
    data += [(1000 + i, "a b\tc", "small", None) for i in range(20)]
    data += [(2000 + i, "word s " * 3, None, None) for i in range(60)]
    data += [(3000, None, "big", None), (3001, "", "empty", None), (3002, "v " * 3000, "big", None)]
    return spark.createDataFrame(data, SCHEMA)


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = [s for s in rest if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in rest}
        full |= {s: most * sizes[s] for s in over}


def test_mix_meets_its_targets_and_bounds(spark):
    got = mix_sources(rows(spark)).toPandas()
    got["source"] = got["source"].astype(object).where(got["source"].notna(), None)
    sizes = {}
    for _, r in got.drop_duplicates("doc_id").iterrows():
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    targets = expected_targets(sizes)
    taken = {s: 0 for s in sizes}
    for _, r in got.iterrows():
        taken[r.source] += r.words
        assert abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target)
        assert r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets), (taken, targets)
    by_doc = got.groupby("doc_id").agg(words=("words", "sum"), size=("size", "first"))
    assert len(by_doc) == 483 and (by_doc.words <= 2 * by_doc["size"]).all()
    # Each slot holds words of one source, as many as any other full slot.
    slots = got[got.words > 0].groupby("slot").agg(n=("words", "sum"), s=("source", lambda x: len(set(x))))
    assert (slots.s == 1).all() and slots.n.max() == slots.n.mode()[0]


def test_sources_are_spread_over_the_schedule(spark):
    got = mix_sources(rows(spark)).where("words > 0").toPandas()
    half = got.slot.max() / 2
    big = got[got.source == "big"]
    first = big[big.slot <= half].words.sum() / big.words.sum()
    assert 0.4 < first < 0.6


def test_reruns_and_other_partitions_agree(spark):
    key = ["doc_id", "slot", "first_word"]
    one = mix_sources(rows(spark)).drop("row_no").toPandas().sort_values(key).reset_index(drop=True)
    two = mix_sources(rows(spark).repartition(7)).drop("row_no").toPandas().sort_values(key)
    assert one.equals(two.reset_index(drop=True))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    data = [(None, "a b", "s", None), (1, "c d e", "s", None), (1, "c d e", "s", None)]
    df = spark.createDataFrame(data, SCHEMA)
    got = mix_sources(df).groupBy("doc_id", "row_no").agg(F.sum("words")).collect()
    assert len(got) == 3 and sum(r[2] for r in got) == 12
    assert mixed_documents(df).columns == df.columns
    # The second pass takes half the words: one or two of the three rows, whole.
    assert mixed_documents(df).count() in (5, 6)
    assert mix_sources(df.limit(0)).count() == 0
    assert mixed_documents(df.limit(0)).count() == 0


def test_the_schedule_decides_what_is_taken(spark, monkeypatch):
    from wattlake.llm import mixing
    plan = mixing.slot_schedule
    monkeypatch.setattr(mixing, "slot_schedule", lambda *args: plan(*args).where("source_no != 1"))
    got = {r.source: r.n for r in mix_sources(rows(spark)).groupBy("source").agg(F.sum("words").alias("n")).collect()}
    assert got["big"] == 0 and got["small"] > 0
    monkeypatch.setattr(mixing, "slot_schedule", lambda *args: plan(*args).limit(0))
    assert mix_sources(rows(spark)).where("words > 0").count() == 0


def test_documents_follow_the_schedule(spark):
    first = {r.doc_id: r.slot for r in mix_sources(rows(spark)).where("words > 0 AND pass = 0").groupBy("doc_id").agg(
        F.min("slot").alias("slot")).collect()}
    once = [r.doc_id for r in mixed_documents(rows(spark), share=0.5, max_passes=1).collect()]
    mixed = [r.doc_id for r in mixed_documents(rows(spark)).collect()]
    assert len(once) == len(set(once)) and len(mixed) > len(first)
    seen = [first[d] for i, d in enumerate(mixed) if d in first and d not in mixed[:i]]
    assert seen == sorted(seen)

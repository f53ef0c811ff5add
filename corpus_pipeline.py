"""Turn the table ``documents`` into a tokenised training mix.

Toxic documents and near-duplicates go, secrets are blotted out, sources are
mixed to their target weights, and what remains is encoded. Every stage takes
``(spark, docs, folder)``; each result but the last has the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattlake.llm import byte_bpe, mixing, near_duplicates, secrets, toxicity
from wattlake.session import read_table, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that a model fitted on ``labels`` holds for toxic."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a placeholder in the place of every secret."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their targets."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with where its pieces begin in the text.

    The ids are decoded again; ids that do not give the text back end the job."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoded = byte_bpe.encode_texts(docs, ranks, checked=True)
    return encoded.select("doc_id", "source", "lang", "token_ids", "piece_starts")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)

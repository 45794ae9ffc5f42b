"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and returns them with the same
columns; the last returns the packed pieces. Every result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm import line_dedup, near_duplicates, packing, quality_classifier, substring_index
from tenantflow.llm.common import stored
from tenantflow.llm.queries import table, tokenizer_path


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, table(spark, base_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def remove_site_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that many sources share."""
    return _like(docs, line_dedup.remove_boilerplate(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out strings that an earlier document holds."""
    return _like(docs, substring_index.remove_repeated_bytes(docs))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_site_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", remove_repeated_strings),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs

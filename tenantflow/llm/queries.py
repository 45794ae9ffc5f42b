"""The operators over the document, page and vector tables of one folder.

Every function takes the session and the folder that holds ``<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm import (
    lexical_search, line_dedup, near_duplicates, nearest_neighbours, packing, quality_classifier, quality_rules, reply_trees,
    substring_dedup, substring_index, subword_codec, url_filters, whitening,
)

URL_RULES = (
    url_filters.UrlRule("org/", allow=True),
    url_filters.UrlRule("example.org/es/", allow=False),
    url_filters.UrlRule("example.org/en/1", allow=False),
    url_filters.UrlRule("com/fr/", allow=True),
    url_filters.UrlRule("com/de/", allow=False),
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def site_boilerplate_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return line_dedup.remove_boilerplate(table(spark, base_dir, "documents"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on each page's url, by rule or by the reputation of its host."""
    pages = table(spark, base_dir, "pages")
    outcomes = pages.select("url", url_filters.page_outcome(F.col("html")).alias("good"))
    return url_filters.filter_urls(pages.select("page_id", "url"), outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "good_high")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth one."""
    vectors, _ = nearest_neighbours.usable_vectors(table(spark, base_dir, "embeddings"))
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where(F.col("id") % 100 == 0))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document earlier ones hold already, with a digest of the rest."""
    found = substring_index.repeated_bytes(table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, from a model that never saw the labels of the held-out ones."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = quality_classifier.train(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates and number of similar documents for each document."""
    return near_duplicates.similar_documents(table(spark, base_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold, and where those were."""
    return substring_dedup.remove_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))


def subword_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subword ids of each document and the text decoded from them."""
    model = tokenizer_path("piece_bpe_32k.model")
    return subword_codec.decode(subword_codec.encode(table(spark, base_dir, "documents"), model), model)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of each document and whether the quality rules keep it."""
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(table(spark, base_dir, "documents").select("doc_id", "text")))
    base = F.col("failed_rules").bitwiseAND(F.lit(quality_rules.policy_mask("v1"))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failed_rules")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on up to 32 principal components of the table, each scaled to unit variance."""
    vectors = table(spark, base_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Size and digests of each conversation and of the text to learn from, read back from its formatted form."""
    formatted = reply_trees.format_conversations(reply_trees.messages_of_turns(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("loss_texts", "")
    return reply_trees.read_back(formatted).select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    docs = table(spark, base_dir, "documents")
    return lexical_search.search(lexical_search.build_index(docs), docs, table(spark, base_dir, "benchmark"))

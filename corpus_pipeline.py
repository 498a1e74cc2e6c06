"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage is a function of the session, the documents that the stage before
left, and the folder of the other tables. ``run`` writes every stage's result
and reads it back before the next one, so a lost executor or a later failure
never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import contamination, lines, near_dups, packing, quality_rules
from tickframe.llm.tables import stored
from tickframe.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is (``left_semi``) or isn't (``left_anti``) in the first column of ``ids``."""
    named = ids.toDF("_listed_id")
    return docs.join(named, docs["doc_id"].eqNullSafe(named["_listed_id"]), how)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects, null and empty texts among them."""
    ledger = quality_rules.measure(docs, keep=docs.columns)
    return ledger.where(quality_rules.passes(F.col("failed"), "2")).select("kept_columns.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat across documents; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs)
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("rest")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[value.alias(c) for c, value in columns.items()])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates."""
    groups = near_dups.near_duplicates(docs)
    return _only(docs, groups.where("doc_id <> component_id").select("doc_id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark; id and text together tell them apart, as ids can be missing."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    found = contamination.find_contamination(keyed, read_table(spark, sf_dir, "benchmark"), short_items=False)
    held = found.select(F.col("doc_id.doc_id").alias("_held_id"), F.col("doc_id.text_hash").alias("_held_hash")).distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["_held_id"]) & (F.xxhash64(docs["text"]) == held["_held_hash"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences of 2048 ids."""
    return packing.pack_table(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

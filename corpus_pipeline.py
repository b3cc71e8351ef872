"""Training-corpus pipeline: each stage's result is written as Parquet and read again by the next.

Documents without a recognisable language and toxic ones go; one document of each near-duplicate group
stays; documents that hold benchmark passages go; what remains is encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.decontamination import benchmark_passages
from costlens.llm.jaccard_join import jaccard_groups
from costlens.llm.language_mixture import UNDETERMINED, fit_languages, language_of
from costlens.llm.piece_tokenizer import PieceModel, pieces_of
from costlens.llm.queries import TOXIC
from costlens.llm.toxicity import fit_lexicon, toxicity_of
from costlens.llm.workspace import new_folder, written


def _free_name(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column of the documents has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: NULL texts and texts without letters.

    If no document says its language, there is none to learn, and every text with a letter stays.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of("text", model)["lang_pred"] != UNDETERMINED)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learned from the labels."""
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_of("text", lexicon)["score"] < TOXIC)


def _keyed(docs: DataFrame, key: str, folder: str) -> DataFrame:
    """Documents with a column `key` that only equal texts share.

    It is the doc_id where there is one and all its rows have the same text, else a number above
    usual ids that comes from the text.
    """
    text, shared = F.xxhash64("text"), _free_name(docs, "shared_id")
    unclear = written(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias(shared)).agg(
        F.min(text).alias("low"), F.max(text).alias("high")).where("low <> high").select(shared), folder, "unclear")
    own = F.col("doc_id").isNotNull() & F.col(shared).isNull()
    return docs.join(unclear, F.col("doc_id") == F.col(shared), "left").withColumn(
        key, F.when(own, F.col("doc_id").cast("long")).otherwise(F.shiftrightunsigned(text, 2) + F.lit(1 << 62))).drop(shared)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of it.

    Documents without an id, or with one that different texts share, are compared too and come last.
    """
    folder, key = new_folder(spark, "near-duplicates"), _free_name(docs, "document_key")
    keyed = _keyed(docs, key, folder)
    found = written(jaccard_groups(keyed, id_column=key).groupBy("doc_id").agg(
        F.max("component_id").alias("component_id"), F.count("*").alias("n")).where("component_id <> doc_id or n > 1"), folder, "found")
    ids = F.col("doc_id").alias(key)
    repeated = keyed.join(found.where("component_id = doc_id").select(ids), key, "left_semi").dropDuplicates([key])
    return keyed.join(found.select(ids), key, "left_anti").unionByName(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. The text decides, so documents need no id."""
    key = _free_name(docs, "document_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    leaks = benchmark_passages(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=key)
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all texts: doc_id and the piece ids. The model lies in the folder that TOKENIZER_DIR names."""
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", pieces_of("text", model).alias("pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder, docs = new_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), folder, name.replace(" ", "-"))
    return docs

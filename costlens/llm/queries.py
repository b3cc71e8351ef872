"""One job per operator over the text tables of a folder; each takes (spark, input folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.decontamination import benchmark_passages
from costlens.llm.jaccard_join import jaccard_groups
from costlens.llm.language_mixture import fit_languages, language_of
from costlens.llm.licenses import find_licenses
from costlens.llm.merkle_manifest import manifest, record_digest
from costlens.llm.piece_tokenizer import PieceModel, pieces_of, text_of
from costlens.llm.quality_rules import quality_verdicts
from costlens.llm.shards import balanced_shards
from costlens.llm.token_alignment import align_tokens, byte_level_encoder, encode_tokens, pair_counts, piece_encoder
from costlens.llm.token_counts import MergeRanks, token_count
from costlens.llm.toxicity import fit_lexicon, toxicity_of
from costlens.llm.warc_archive import read_archives, write_archives
from costlens.llm.workspace import new_folder, written

#: Score from which a text counts as toxic.
TOXIC = 0.3
#: Tokens that fit into one training sequence.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int):
    """A document's part of a hold-out split, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, by a model fitted on four fifths of those with a known language."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(5) == 0)
    model = fit_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_of("text", model).alias("found")).select("doc_id", "held_out", "found.*")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and report what is read back from them."""
    archive = new_folder(spark, "warc")
    manifest = write_archives(_table(spark, folder, "pages"), archive)
    return read_archives(manifest, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return quality_verdicts(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a lexicon learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    lexicon = fit_lexicon(docs.where("not held_out"), _table(spark, folder, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity_of("text", lexicon).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
                         "found.terms")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard_groups(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, and whether decoding them gives the text back.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = PieceModel.load(_tokenizer("piece_bpe_32k.model"))
    encoded = _table(spark, folder, "documents").select("doc_id", "text", pieces_of("text", model).alias("pieces"))
    return encoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "pieces",
                          text_of("pieces", model).eqNullSafe(F.col("text")).alias("restored"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal size."""
    return balanced_shards(_table(spark, folder, "documents"), 8)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in all documents."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut all documents, and how usual each document's overlaps are.

    The tokenizers are byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    store = new_folder(spark, "alignment")
    tokenizers = byte_level_encoder(_tokenizer("byte_bpe_50k.json")), piece_encoder(_tokenizer("piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    encoded = written(encode_tokens(docs, *tokenizers), store, "encoded")
    pairs = written(pair_counts(encoded, *tokenizers), store, "pairs")
    aligned = align_tokens(encoded, pairs, *tokenizers, key="row")
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents by source, checked against a copy in which every fifth text lost its capitals."""
    docs = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = record_digest([*fields, "text"])
    return manifest(docs.select(F.col("source").alias("key"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
                                F.when(_fold(5) == 0, record_digest([*fields, lowered])).otherwise(leaf).alias("seen"))).select(
        F.col("id").alias("doc_id"), F.col("key").alias("source"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents, and which are too long for one training sequence.

    The tokenizer is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = MergeRanks.load(_tokenizer("piece_bpe_32k.model"))
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count("text", model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

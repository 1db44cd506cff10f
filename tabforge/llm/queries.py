"""The operators of this package applied to whole corpus tables.

Each function takes a session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import decontamination, finding_labels, licenses, line_dedup, mixing, near_dedup, quality, secrets, token_files, toxicity, vptree
from tabforge.session import materialize, scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every document with the forest's verdict; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    candidates = materialize(secrets.find_candidates(docs, secrets.language_statistics(docs)))
    findings = finding_labels.labelled(candidates.where("crc32(cast(doc_id as string)) % 5 <> 0"))
    return secrets.judge_candidates(candidates, secrets.train_forest(findings))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, exactly."""
    vectors = _table(spark, folder, "embeddings")
    return vptree.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def token_files_roundtrip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and describe each document as read back from them."""
    out = scratch_path(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer, END_ID)
    return token_files.read_token_files(spark, out)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicate_classes(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mixed_copies(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 5 == 0
    model = toxicity.train_toxicity(docs, labels.where(~held_out("doc_id")))
    scored = toxicity.toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document is, or names in a line."""
    return licenses.license_scan(_table(spark, folder, "documents"), licenses.known_licenses(spark))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    decided = line_dedup.line_decisions(_table(spark, folder, "documents").select("doc_id", "text"))
    return decided.select(
        "row.doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(line_dedup.kept_text(), 256).alias("kept_sha256"),
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of each document towards the good ones, and whether it is drawn."""
    drawn = quality.resampled(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return drawn.select("doc_id", "log_weight", "draw", "selected")

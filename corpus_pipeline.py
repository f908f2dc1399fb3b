"""Corpus pipeline from raw documents to shuffled token IDs: filter, deduplicate, redact, resample and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.

Every stage returns an empty DataFrame for empty input. Very long texts are not split: each is processed by a single
task, which needs up to a few dozen times the text's size in memory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, mixing, pii, quality, simhash
from tallyhouse.llm.tables import DOCUMENTS, LABELS, read
from tallyhouse.sources.results import reserve_output_folder, written_once
from tallyhouse.sources.scratch import create_scratch_folder, short_lived_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return quality.filter_by_quality(docs, read(spark, sf_dir, LABELS), stratum="lang")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by sqrt(size). Upsampled rows keep their ID."""
    return mixing.resample_documents(
        docs, mixing.compute_sampling_rates(docs, temperature=2.0), annotate=False
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row. Null texts have no tokens."""
    encoded = bpe.encode(docs, bpe.load_encoding(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet output that the next stage reads.

    With ``out_dir``, outputs persist under their stage names, and an interrupted run resumes at the first missing one.
    Raises ``SourceConflict`` if the existing outputs were produced from different input files or stages.
    """
    docs = read(spark, sf_dir, DOCUMENTS)
    folder = out_dir or create_scratch_folder(spark)
    if out_dir:
        inputs = {"documents": docs, "labels": read(spark, sf_dir, LABELS)}
        reserve_output_folder(
            spark,
            out_dir,
            inputs,
            stages=[name for name, _ in STAGES],
            vocabulary=bpe.load_encoding().name,
        )
    for name, stage in STAGES:
        with short_lived_scratch():
            docs = written_once(
                spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return docs

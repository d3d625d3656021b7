"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the ``documents`` schema. Stages scan their input more than once, so ``run_pipeline``
materialises it in shared storage, where it also survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.llm.credentials import mask_secrets
from pulsemend.llm.languages import filter_by_language, learn_profiles
from pulsemend.llm.mixing import mix
from pulsemend.llm.queries import STANDARD_MIX, read_corpus_table, with_token_digests
from pulsemend.llm.text_duplicates import drop_text_duplicates
from pulsemend.session import stage_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language profiles from the document labels and drop documents that match none."""
    return filter_by_language(
        docs, stage_to_parquet(learn_profiles(docs), "language-profiles")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_text_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in place, preserving the surrounding text."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``."""
    return mix(docs, **STANDARD_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with checksums of the IDs and the decoded text."""
    return with_token_digests(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lang", "source", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs

"""Named queries that each run one operator on a table in a data directory and summarise the output.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.llm.articles import extract_articles
from pulsemend.llm.credentials import STRONG_PATTERNS, find_secrets
from pulsemend.llm.embedding_duplicates import find_embedding_duplicates
from pulsemend.llm.languages import identify_languages, learn_profiles
from pulsemend.llm.licenses import scan_licenses
from pulsemend.llm.mixing import plan_mix
from pulsemend.llm.neighbours import find_nearest_neighbours
from pulsemend.llm.pieces import load_model, round_trip
from pulsemend.llm.sharding import shuffle_into_shards
from pulsemend.llm.text_duplicates import find_text_duplicates
from pulsemend.sources.tables import table_path

BASE_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]
STANDARD_MIX = {"weights": (5, 2, 1), "scale": 1.5, "max_copies": 2}
STANDARD_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and terms, and the positions of ``BASE_NOTICES`` matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(BASE_NOTICES)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("bigint").alias("n_base"),
        F.array_min(base_findings["word"]).alias("first_word"),
        F.array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings["label"]).alias("base_labels"),
        format_labels(F.concat(base_findings["label"], "licenses")).alias("labels"),
        "score",
        "expression",
        "terms",
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard, slot and post-shuffle checksum, balancing shards by row count.

    ``size`` is the byte length plus one separator. Null text is treated as empty, with checksum 0.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), num_shards
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def neighbour_lists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours in the full table for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return find_nearest_neighbours(embeddings, queries, k).withColumnRenamed(
        "neighbour_id", "vec_id"
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and decoded text."""
    tokens = with_token_digests(
        read_corpus_table(spark, data_dir, "documents"), model_path
    )
    return tokens.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_token_digests(
    documents: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Apply ``round_trip`` and add digest columns. Defaults to the model in ``$TOKENIZER_DIR``."""
    model = load_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], STANDARD_MODEL)
    )
    # to_json gives comma-separated ids in brackets without first casting each to a string.
    ids_json = F.to_json("ids").cast("binary")
    return round_trip(documents, model).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(F.substring(ids_json, 2, F.length(ids_json) - 2), 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``.

    Also includes per-kind counts and a digest of the ``STRONG_PATTERNS`` matches.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted article text and its length in code points."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings: same label and cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    groups = find_embedding_duplicates(embeddings, threshold=0.98, label="label")
    return groups.select("vec_id", "n_links", "component_id", "kept")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the ``held_out`` third."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    predictions = identify_languages(
        documents, learn_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents: Jaccard similarity of at least 0.8 on two-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_text_duplicates(documents, shingle_words=2, threshold=0.8)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``STANDARD_MIX`` samples from each document, including repeats."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **STANDARD_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )

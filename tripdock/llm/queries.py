"""Queries that run each corpus operator on a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdock.cluster import pin, new_scratch_path
from tripdock.llm.embeddings import ProjectionIndex, near_duplicate_vectors
from tripdock.llm.license_rules import BASE_PHRASE_RULES
from tripdock.llm.licenses import scan_licenses
from tripdock.llm.minhash import MinHashIndex, near_duplicates
from tripdock.llm.passages import remove_repeated_passages
from tripdock.llm.pieces import PieceTokenizer
from tripdock.llm.quality import fit_quality_model
from tripdock.llm.templates import find_leaks
from tripdock.llm.toxicity import fit_toxicity_model
from tripdock.llm.training import labelled_sample
from tripdock.llm.warc_reader import read_warc, resolve_revisits
from tripdock.llm.warc_writer import write_warc

DECISION_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def with_token_ids(docs: DataFrame) -> DataFrame:
    """Tokenize each document with 10% merge dropout and flag whether decoding is lossless."""
    encoded = docs.select(
        "doc_id", PieceTokenizer().encode("text", "doc_id").alias("pieces")
    )
    return encoded.select(
        "doc_id",
        F.col("pieces.ids").alias("token_ids"),
        F.coalesce(F.array_size("pieces.ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "pieces.lossless",
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token IDs with the result of a round-trip decoding check."""
    return with_token_ids(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    index = MinHashIndex(shingle_words=3, percent=85)
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"), index)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    return _train_and_score(
        spark, data_dir, "toxic", fit_toxicity_model, _is_in_fold(1, of=3)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a quarter of the labels from training."""
    return _train_and_score(
        spark, data_dir, "quality", fit_quality_model, _is_in_fold(2, of=4)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity of at least 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(
        vectors, ProjectionIndex(min_cosine=0.98), within="label"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with any benchmark items it leaks, verbatim or reparameterised."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leaks = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.sum("matched_tokens").alias("matched_tokens"),
        F.max("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory and read them back."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    payload_summary = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records = read_warc(spark, warc_dir).withColumn("payload", payload_summary)
    records = records.select(
        "page_id", "record_id", "record_type", "refers_to", "status", "payload"
    )
    records = resolve_revisits(pin(records), ["page_id", "payload"])
    return records.withColumn(
        "payload", F.coalesce("original.payload", "payload")
    ).select(
        "page_id",
        "payload.*",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
    WITH bodies AS (
        SELECT page_id, coalesce(html, '') AS body,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
        FROM pages
    )
    SELECT page_id, strlen(body) AS payload_bytes, sha1(body) AS payload_digest,
           if(strlen(body) >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
           if(strlen(body) >= 1000 AND page_id < last_id, last_id, NULL) AS refers_to
    FROM bodies
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and the positions of its first and last base phrases.

    Base phrases are the bare names of the three most common licences. They are counted even when
    a longer notice suppresses them. The score comes from the highest-priority detection.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scans = docs.select("doc_id", scan_licenses("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    base_patterns = [rule.pattern for rule in BASE_PHRASE_RULES]
    scans = scans.withColumns(
        {
            "base": F.filter(
                "detections", lambda match: match["pattern"].isin(base_patterns)
            ),
            "winners": F.filter("detections", lambda match: ~match["suppressed"]),
        }
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scans.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "winners.label")).alias("labels"),
        (F.coalesce(F.array_max("detections.priority"), F.lit(0)) / 100).alias("score"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that already appear in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        (F.size("removed") > 0).alias("has_repeats"),
        F.size("removed").cast("long").alias("removed_passages"),
        removed_bytes.cast("long").alias("removed_bytes"),
        "text",
    )


def _is_in_fold(fold: int, *, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    label_column: str,
    fit_model,
    is_held_out: Column,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_model(labelled_sample(docs, train_labels, label_column))
    scores = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )

"""Queries that apply each operator to the full tables in a corpus directory, called as ``name(spark, corpus_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    clustering,
    exact_dedup,
    html_extraction,
    language_id,
    lm_scoring,
    mixing,
    packing,
    pii,
    simhash,
    tokenizing,
    top_k_search,
    warc,
)
from tillhouse.llm.corpus import is_held_out, read_documents, read_pages
from tillhouse.llm.pii_candidates import BASE_GENERATORS
from tillhouse.llm.vectors import quantize, read_embeddings
from tillhouse.runtime import materialize, new_scratch_path


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return html_extraction.extract_main_text(read_pages(spark, corpus_dir))


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical copy kept by exact deduplication."""
    return exact_dedup.find_duplicates(read_documents(spark, corpus_dir)).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's probability under a trigram model trained on six sevenths of the corpus."""
    return lm_scoring.score_documents(
        read_documents(spark, corpus_dir), is_held_out(folds=7)
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of three quarters of the corpus."""
    docs = read_documents(spark, corpus_dir)
    held_out = is_held_out(folds=4)
    model = language_id.train_language_filter(docs.where(~held_out))
    predictions = model.with_guess(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, corpus_dir))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is sampled into the training mix."""
    return mixing.draw_mix(read_documents(spark, corpus_dir)).drop("text_hash")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenizing.tokenize_documents(read_documents(spark, corpus_dir))
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each capture."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_pages(spark, corpus_dir), archive_path)
    return capture_report(warc.read_records(spark, archive_path))


def capture_report(records: DataFrame) -> DataFrame:
    """Report each capture's page, stored payload size and digest, and the original page for revisit records."""
    page_id = F.regexp_extract(
        F.col("payload").cast("string"), r"(?m)^page-id: (-?\d+)", 1
    ).try_cast("bigint")
    is_response = F.col("type") == "response"
    record_stats = records.select(
        *("record_id", "type", "target_uri", "concurrent_to", "refers_to"),
        F.when(F.col("type") == "metadata", page_id).alias("page_id"),
        F.when(is_response, F.length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(is_response, warc.payload_digest("payload")).alias("payload_digest"),
    )
    captures = warc.with_originals(materialize(warc.assemble_captures(record_stats)))
    return captures.select(
        F.get("metadata.page_id", 0).alias("page_id"),
        F.coalesce("response.payload_bytes", "original.response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("response.payload_digest", "original.response.payload_digest").alias(
            "payload_digest"
        ),
        F.col("response.type").alias("record_type"),
        F.get("original.metadata.page_id", 0).alias("refers_to"),
        F.col("request.target_uri").alias("url"),
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-format spans."""
    docs = read_documents(spark, corpus_dir)
    return span_report(pii.with_spans(docs, pii.train_corpus_model(docs)))


def span_report(spans_df: DataFrame) -> DataFrame:
    """Summarize each document's PII spans, formatting them as comma-separated ``kind:start:end`` entries."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    counts = (count_base_spans(generator.kind) for generator in BASE_GENERATORS)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def run_report(collapsed_df: DataFrame) -> DataFrame:
    """Summarize each ``collapse_runs`` row with its run count, longest run, and digests of the runs and text.

    Ties for the longest run are broken by earliest start, then shortest period.
    """
    longest = F.array_min(
        F.transform(
            "runs", lambda run: F.struct((-run.length).alias("rank"), run.alias("run"))
        )
    ).run
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    return collapsed_df.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def best_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 other embeddings by inner product."""
    vectors = quantize(read_embeddings(spark, corpus_dir), scale=64)
    return top_k_search.search(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with its distance to the centroid and the cluster's inertia."""
    result = clustering.cluster(
        quantize(read_embeddings(spark, corpus_dir), scale=256), k=40, rounds=5, seed=2
    )
    joined_df = result.members.join(F.broadcast(result.summary()), "cluster")
    return joined_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

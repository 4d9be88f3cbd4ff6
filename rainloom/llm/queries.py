"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainloom.llm import (
    bpe,
    fuzzy_lines,
    mixing,
    multi_index,
    page_difference,
    quality,
    sentence_spans,
    simhash,
    toxicity,
    warc,
)
from rainloom.sources.tables import read_table
from rainloom.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_INTERVAL = 100
HOLDOUT_INTERVAL = 5


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near-duplicates."""
    components_df = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2
    )
    return components_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier text, and return each document with the removed ranges."""
    cleaned_df = sentence_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    return cleaned_df.select("doc_id", "text", "n_removed_sentences", "removed_spans")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language's certified cutoffs."""
    assessed_df = quality.assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assessed_df.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A fifth of the documents are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_INTERVAL == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = toxicity.score_toxicity(docs, model).withColumnRenamed(
        "toxicity", "score"
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenized_df = bpe.round_trip(docs, bpe.Tokenizer.from_rank_file())
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's capture metadata."""
    warc_path = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_path)
    captures_df = warc.index_captures(warc.read_warc(spark, warc_path))
    return captures_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
    )


def multi_index_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours found for every hundredth embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    neighbours_df = multi_index.nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % QUERY_INTERVAL == 0), vectors_df, k=10
    )
    return neighbours_df.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted mix the same size as the corpus."""
    plan_df = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = page_difference.extract_main_text(
        read_table(spark, data_dir, "pages")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_lines"
    )


def fuzzy_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are exact or near-duplicates of earlier text."""
    cleaned_df = fuzzy_lines.remove_fuzzy_lines(
        read_table(spark, data_dir, "documents")
    )
    return cleaned_df.select("doc_id", "text", "n_removed_lines")

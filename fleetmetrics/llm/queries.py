"""Predefined reports over a corpus folder, one per operator, each with one row per document."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm import sentence_pieces, warc
from fleetmetrics.llm.corpus import (
    BYTE_BPE,
    PIECE_MODEL,
    in_fold,
    read_corpus_table,
    tokenizer_path,
)
from fleetmetrics.llm.decontamination import contamination_report, find_overlaps
from fleetmetrics.llm.expressions import or_empty
from fleetmetrics.llm.language_id import identify_languages, fit_language_automata
from fleetmetrics.llm.line_dedup import build_keep_bitmaps, removal_report
from fleetmetrics.llm.quality_rules import evaluate_quality
from fleetmetrics.llm.secret_scan import SECRET_PATTERNS, find_secrets
from fleetmetrics.llm.simhash import near_duplicate_groups
from fleetmetrics.llm.suffix_tree import score_texts, train_suffix_tree
from fleetmetrics.llm.token_counts import count_tokens, load_byte_bpe
from fleetmetrics.storage.scratch import scratch_folder

LANGUAGE_TEST_FOLD = 0
SCORING_TEST_FOLD = 1
CONTEXT_TOKENS = 512


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a reproducible sampled segmentation of each text and whether it decodes losslessly."""
    model = sentence_pieces.load_piece_model(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = sentence_pieces.encode(_read_documents(spark, folder), model)
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language, excluding the ``held_out`` 20% from training for evaluation."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(LANGUAGE_TEST_FOLD)
    predictions = identify_languages(
        docs, fit_language_automata(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's total and dropped line counts and a digest of the deduplicated text."""
    docs = _read_documents(spark, folder)
    digest = F.sha2(or_empty(F.col("text")), 256)
    report = removal_report(docs, build_keep_bitmaps(docs))
    return report.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's benchmark overlap in words and a digest of the matched item ids."""
    docs = _read_documents(spark, folder)
    overlaps = find_overlaps(docs, read_corpus_table(spark, folder, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_report(docs, overlaps).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under a model trained without the ``held_out`` 20%."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(SCORING_TEST_FOLD)
    model = train_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's secret spans, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(texts, ",")

    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives (in scratch space by default) and read the records back."""
    output = output or scratch_folder(spark, "warc")
    index = warc.write_archives(read_corpus_table(spark, folder, "pages"), output)
    return warc.read_records(index, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's signals and whether it passes rules calibrated on its source's labels."""
    results = evaluate_quality(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept")


def token_totals(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's byte and token counts and whether it exceeds the context window."""
    tokenizer = load_byte_bpe(tokenizer_path(BYTE_BPE, tokenizer_dir))
    return count_tokens(_read_documents(spark, folder), tokenizer).select(
        "doc_id",
        F.octet_length(or_empty(F.col("text"))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )

"""Turns a folder of raw documents into token ids for training.

Each stage reads the previous stage's output and is materialized as Parquet in the shared scratch
directory, so executor loss never recomputes a completed stage. All stages except the last preserve
their input columns, regardless of column names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm import sentence_pieces
from fleetmetrics.llm.corpus import PIECE_MODEL, read_corpus_table, tokenizer_path
from fleetmetrics.llm.decontamination import drop_contaminated, find_overlaps
from fleetmetrics.llm.language_id import filter_by_language_score, fit_language_automata
from fleetmetrics.llm.line_dedup import drop_repeated_lines
from fleetmetrics.llm.simhash import drop_near_duplicates
from fleetmetrics.session import cluster_session, local_session
from fleetmetrics.sources.tables import fingerprint
from fleetmetrics.storage.scratch import materialize, read_or_compute


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no best-fit labelled language."""
    return filter_by_language_score(docs, fit_language_automata(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines also found in a lower-id document and update ``n_chars``, keeping all rows."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates. Documents with no words form a single group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the corpus's benchmark table."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_overlaps(docs, benchmark))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as sampled piece ids (null for null text) and flag lossless round trips."""
    model = sentence_pieces.load_piece_model(tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode(docs, model)
    return encoded.select(
        "doc_id", "lang", "source", "piece_ids", "n_pieces", "lossless"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Run all stages, checkpoint each under ``output``, and return the paths by stage name.

    An interrupted run resumes from its first incomplete stage. If the input files have changed,
    all stages are recomputed in a new directory and existing checkpoints are left untouched.
    """
    checkpoint_dir = f"{output}/{fingerprint(spark, sf_dir, 'documents', 'benchmark')}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_compute(
            spark, checkpoint_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return {name: f"{checkpoint_dir}/{name}" for name, _ in STAGES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline with checkpoints and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "corpus", help="the folder with the documents and the benchmark"
    )
    parser.add_argument("output", help="the folder in which the stages are kept")
    args = parser.parse_args(argv)
    if spark is None:
        spark = local_session(args.local) if args.local else cluster_session()
    for name, path in run_with_checkpoints(spark, args.corpus, args.output).items():
        print(f"{name:26} {spark.read.parquet(path).count():>15,} {path}")


if __name__ == "__main__":
    main()

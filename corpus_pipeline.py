"""Build packed training sequences from raw documents: ``python corpus_pipeline.py INPUT OUTPUT [--local CORES]``.

Each stage processes the full output of the previous one. Results are written as Parquet and read back, so losing an
executor requires recomputing at most part of one stage, and every stage's output can be inspected afterwards.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.exact import drop_exact_duplicates
from aislewise.llm.inputs import DOCUMENTS, QUALITY_THRESHOLD, quality_classifier
from aislewise.llm.passages import remove_repeated_passages
from aislewise.llm.reports import sequence_layout, token_sequences
from aislewise.llm.simhash import drop_near_duplicates
from aislewise.session import build_session
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return quality_classifier(spark, docs, sf_dir).filter(docs, QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each SimHash near-duplicate cluster (4-word shingles, Hamming distance at most 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more bytes that occur in an earlier document, and drop documents this leaves empty."""
    return remove_repeated_passages(docs, width=50).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece a sequence and offset. An empty text yields only the end token."""
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a table named after each stage to ``output_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    output = OutputFolder(spark, output_dir)
    for name, stage in STAGES:
        docs = output.table(name).replace(stage(spark, docs, sf_dir))
    return docs


def export_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write each packed sequence's token IDs to the ``sequences`` table, given a completed run in ``output_dir``."""
    output, (last_text_stage, _) = OutputFolder(spark, output_dir), STAGES[-2]
    return output.table("sequences").replace(
        token_sequences(output.table(last_text_stage).read())
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a table of documents."
    )
    parser.add_argument(
        "input",
        metavar="INPUT",
        help="the folder that holds the documents and their labels",
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for each stage's table"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="also write the token ids of every sequence",
    )
    options = parser.parse_args()
    session = build_session(options.local)
    run(session, options.input, options.output)
    if options.sequences:
        export_sequences(session, options.output)

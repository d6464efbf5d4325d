"""Corpus table definitions and settings shared by the reports and the pipeline."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from aislewise.llm.bpe import BytePairCodec
from aislewise.llm.quality import QualityClassifier, train_quality_classifier
from aislewise.llm.sharding import ShardTree
from aislewise.llm.urls import UrlRule
from aislewise.sources.files import read_table
from aislewise.sources.schemas import Table

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARD_TREE = ShardTree.uniform(regions=2, racks_per_region=3, shards_per_rack=4)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _define_table(name: str, **columns: DataType) -> Table:
    return Table(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


_LONG, _STRING = LongType(), StringType()

DOCUMENTS = _define_table(
    "documents", doc_id=_LONG, text=_STRING, lang=_STRING, source=_STRING, n_chars=_LONG
)
LABELS = _define_table("labels", doc_id=_LONG, quality=_LONG)
PAGES = _define_table("pages", page_id=_LONG, url=_STRING)
EMBEDDINGS = _define_table(
    "embeddings", vec_id=_LONG, embedding=ArrayType(DoubleType())
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a classifier on the ``docs`` that have a quality label in ``data_dir``, excluding the holdout set."""
    return train_quality_classifier(
        docs, read_table(spark, data_dir, LABELS).filter(~is_held_out())
    )


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the tokenizer file ``name`` from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    path = Path(tokenizer_dir, name)
    return _load_cached_codec(path, path.stat().st_mtime_ns)


@lru_cache(maxsize=2)
def _load_cached_codec(path: Path, _modified: int) -> BytePairCodec:
    return BytePairCodec.from_file(path)

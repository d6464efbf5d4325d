"""Report jobs that each apply one operator to a full table in a data directory and return row-level results."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import inputs
from aislewise.llm.bpe import round_trip
from aislewise.llm.documents import to_utf8_bytes
from aislewise.llm.exact import find_exact_duplicate_groups
from aislewise.llm.inputs import DOCUMENTS, EMBEDDINGS, PAGES
from aislewise.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES
from aislewise.llm.licenses import LicenseIndex
from aislewise.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from aislewise.llm.passages import remaining_bytes, find_repeated_passages
from aislewise.llm.search import quantize_embedding, find_top_inner_products
from aislewise.llm.sharding import assign_shards
from aislewise.llm.simhash import find_near_duplicate_groups
from aislewise.llm.urls import filter_urls
from aislewise.sources.files import read_table


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = inputs.QUALITY_THRESHOLD
) -> DataFrame:
    """Score the quality of every document, using a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    score = inputs.quality_classifier(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", inputs.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, first and last base phrase positions, and best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    docs = read_table(spark, data_dir, DOCUMENTS)
    scanned = docs.select(
        "doc_id",
        LicenseIndex(docs, (*BASE_PHRASES, *LICENSE_NOTICES)).scan().alias("scan"),
    )
    matches = F.col("scan.matches")
    base_matches = F.col("base")
    return scanned.withColumn(
        "base", F.filter(matches, lambda match: match["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "scan.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by id, and report its assignment if one more shard were added."""
    docs = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("long") + 8).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
    )
    shard_after_resize = inputs.SHARD_TREE.grown().shard_of("doc_id")
    return assign_shards(docs, inputs.SHARD_TREE).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each piece of ``docs`` in the packed sequences, with a checksum instead of token ids."""
    pieces = (
        _build_pieces(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, inputs.SEQUENCE_TOKENS)


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the training sequences described by :func:`sequence_layout`: one row each, with all its token ``ids``."""
    return assemble_sequences(
        pack_pieces(_build_pieces(docs, tokenizer_dir), inputs.SEQUENCE_TOKENS)
    )


def _build_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = inputs.load_tokenizer(inputs.PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_and_split(
        docs, tokenizer, inputs.SEQUENCE_TOKENS, inputs.END_OF_DOCUMENT_ID
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 2,048-token training sequences as the packing algorithm allows."""
    return sequence_layout(read_table(spark, data_dir, DOCUMENTS), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id in each group."""
    return find_exact_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), keep="largest"
    ).drop("text_hash")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50 or more bytes of an earlier one, with a digest of the remainder."""
    return find_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    ).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        F.aggregate(
            "spans.length", F.lit(0).cast("long"), lambda total, length: total + length
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    round_trip_col = round_trip(
        inputs.load_tokenizer(inputs.WORD_TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id", round_trip_col.alias("coded")
    )
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its similarity to rule-matched URLs."""
    classified = filter_urls(read_table(spark, data_dir, PAGES), inputs.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, count: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``count`` neighbours by inner product for every ``query_every``-th embedding, quantized to 1/256."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding", 256).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, count
    )


def get_equivalent_sql(report_name: str) -> str:
    """Return a DuckDB query over the input tables that produces the same rows as the named report."""
    return (resources.files(__package__) / "sql" / f"{report_name}.sql").read_text(
        "utf-8"
    )

"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from aislewise.execution import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row score label shard slot lot position rank ticket kept text_hash fingerprint leader spans variant others cut "
    "length ids offset bucket"
).split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnlmé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return edge-case (doc_id, text) pairs, with null and duplicate IDs and one text in a third of the rows."""
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 600)
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "a b c",
        "A B C",
        "-" * 400,
        "intro " + "-" * 90,
        "中文字" * 30,
        "😀é\x00\r\n" * 20,
    ]
    texts += [
        long_text,
        long_text + " more",
        long_text.replace(long_text[:3], "zz", 1),
        generate_text("huge", 40_000),
        generate_text("huge", 30_000),
    ]
    texts += [
        f"{generate_text(i, 30)} {passage} {generate_text(-i, i)}" for i in range(1, 25)
    ]
    texts += [generate_text("popular", 40)] * 24
    random.Random(0).shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    duplicate_rows = [(1000, generate_text("twice", 50))] * 2
    same_id_rows = [
        (1001, generate_text("one", 20) + passage),
        (1001, generate_text("other", 30)),
    ]
    return [
        *rows,
        *duplicate_rows,
        *same_id_rows,
        (None, long_text),
        (None, generate_text("unnamed", 20)),
        (2**63 - 1, ""),
        (-(2**63), "x"),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(
        3, F.xxhash64("doc_id")
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def collect_row_counts(df, *columns):
    """Collect the given columns into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))

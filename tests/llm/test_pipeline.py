import zlib

import corpus_pipeline
from aislewise.llm.inputs import DOCUMENTS, LABELS
from tests.llm.corpora import generate_text
from tests.support.compare import read_output_table
from tests.support.tables import write_tables


def test_each_stage_removes_expected_content(spark, tmp_path):
    # Synthetic clean texts, and synthetic low-quality texts with symbols between the words.
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)}
    low_quality = {
        doc_id: generate_text(doc_id, 80).replace(" ", " $$$ ")
        for doc_id in range(60, 90)
    }
    passage = generate_text("passage", 60)
    first_prefix = generate_text("first", 60) + "."
    second_prefix = generate_text("second", 60) + "!"
    texts |= {
        100: texts[1],
        101: texts[2].replace(" ", "\t"),
        102: first_prefix + passage,
        103: second_prefix + passage,
        104: None,
    }
    tables = {
        DOCUMENTS: [
            {"doc_id": doc_id, "text": text, "source": "web"}
            for doc_id, text in (texts | low_quality).items()
        ],
        LABELS: [
            {"doc_id": doc_id, "quality": int(doc_id in texts)}
            for doc_id in range(10, 85)
        ],
    }
    pieces = corpus_pipeline.run(
        spark, write_tables(tmp_path / "in", tables), f"{tmp_path}/out"
    ).collect()

    stages = [
        read_output_table(tmp_path / "out", name).set_index("doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [set(texts) ^ set(stage.index) for stage in stages] == [
        set(),
        {1},
        {1, 101},
        {1, 101},
    ]
    assert all(["doc_id", *stage.columns] == DOCUMENTS.schema.names for stage in stages)
    changed = {
        doc_id: text
        for doc_id, text in stages[-1]["text"].dropna().items()
        if text != texts[doc_id]
    }
    assert changed == {103: second_prefix} and stages[-1]["n_chars"][103] == len(
        second_prefix
    )
    assert sorted(piece.doc_id for piece in pieces) == sorted(stages[-1].index)

    token_bytes = dict(
        corpus_pipeline.export_sequences(spark, f"{tmp_path}/out")
        .select("sequence_id", "ids")
        .collect()
    )
    assert sum(map(len, token_bytes.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                token_bytes[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, {DOCUMENTS: [], LABELS: []})
        ).collect()
        == []
    )


def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, odd_docs, tmp_path
):
    data_dir = write_tables(tmp_path, {LABELS: []})
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        assert set(odd_docs.dtypes) <= set(docs.dtypes)
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.filter("doc_id = 1000").count() == 1

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aislewise.execution import create_local_df
from aislewise.llm import quality, reports
from aislewise.llm.quality import FtrlParams, HashedNgrams, train_quality_classifier
from tests.llm.corpora import collect_row_counts, documents, generate_text


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_features_are_unit_vectors_of_unigrams_bigrams_and_repeats_per_text():
    rows, columns, values = HashedNgrams().of(pa.array(["a b a", "", "b", "a-b"]))
    assert rows.tolist() == [0] * 5 + [2] + [3] * 5
    assert sorted(values[rows == 0] ** 2) == pytest.approx([1 / 6] * 4 + [2 / 6])
    assert set(columns[rows == 2]) < set(columns[rows == 0])


def test_ftrl_update_matches_hand_computed_values():
    ftrl = FtrlParams(alpha=1.0, beta=1.0, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert ftrl.weights(*state) == pytest.approx([0.4 / 2, 0, 0])


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    scores = reports.quality_scores(spark, medium_dir).toArrow().to_pandas()
    assert scores["doc_id"].is_unique and len(scores) == len(
        pd.read_parquet(f"{medium_dir}/documents.parquet")
    )
    assert scores["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    acceptance_rates = held_out.groupby("quality")["predicted"].mean()
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.2


def test_sharded_training_is_invariant_to_partitioning_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_ROWS_PER_SHARD", 30)
    rows = [
        (doc_id, generate_text(doc_id, 40).replace(" ", " " if doc_id % 3 else " $$ "))
        for doc_id in range(150)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(900)]
    )
    model = train_quality_classifier(docs, labels, max_rows=90, epochs=2)
    retrained = train_quality_classifier(
        docs.union(docs).repartition(7), labels.union(labels), max_rows=90, epochs=2
    )
    assert np.array_equal(model.weights, retrained.weights)
    assert set(collect_row_counts(model.filter(docs, 0.5), "doc_id")) == {
        (doc_id,) for doc_id in range(150) if doc_id % 3
    }


def test_edge_case_row_scores_depend_only_on_text(spark, odd_docs, odd_rows):
    labels = [
        (doc_id, [0, 1, None][index % 3]) for index, (doc_id, _) in enumerate(odd_rows)
    ]
    model = train_quality_classifier(odd_docs, make_labels_df(spark, labels), epochs=1)
    scored = odd_docs.select("text", model.score()).collect()
    assert len(scored) == len(odd_rows) and all(0 < score < 1 for _, score in scored)
    assert len({(text or "", score) for text, score in scored}) == len(
        {text or "" for text, _ in scored}
    )


def test_every_text_scores_one_half_without_training_data(spark, odd_docs, no_docs):
    model = train_quality_classifier(no_docs, make_labels_df(spark, [(1, 1)]))
    assert set(collect_row_counts(odd_docs, model.score())) == {(0.5,)}
    assert model.filter(no_docs, 0.3).isEmpty()

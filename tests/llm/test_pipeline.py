"""The pipeline on documents with planted faults. The insults are made up for the test."""

import pytest

import corpus_pipeline
from meterlake.llm import frames
from meterlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from meterlake.sources.scratch import materialize
from tests.builders import collect_sorted_rows, write_table
from tests.failures import lose_executor_data
from tests.llm.texts import replace_words, prose, with_conflicting_columns, words


def write_input_tables(data_dir, texts: dict, benchmark_items=()) -> str:
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    for table, table_rows in [
        (DOCUMENTS, rows),
        (BENCHMARK, enumerate(benchmark_items)),
        (LABELS, []),
    ]:
        write_table(table.path_in(str(data_dir)), table, table_rows)
    return str(data_dir)


@pytest.fixture
def failing_executors(spark, monkeypatch):
    """Simulate the loss of all executor data after every checkpoint."""

    def materialize_with_executor_loss(df):
        materialized_df = materialize(df)
        lose_executor_data(spark)
        return materialized_df

    monkeypatch.setattr(frames, "materialize", materialize_with_executor_loss)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path, failing_executors):
    boilerplate = prose(15, "notice")
    benchmark_item = prose(14, "item")
    story_words = words(120, "story")
    texts = {
        1: f"{prose(50, 1)}\n{boilerplate}",
        2: f"{replace_words(boilerplate, 3)}\n{prose(50, 2)}",
        3: "you stupid w0rthless idiot",
        4: boilerplate,
        5: " ".join(story_words),
        6: " ".join(story_words[:60]) + "\n" + " ".join(story_words[60:]),
        7: f"{prose(50, 7)} {benchmark_item.upper()}",
        8: None,
        9: "",
    }
    data_dir = write_input_tables(tmp_path, texts, [benchmark_item])
    docs = with_conflicting_columns(DOCUMENTS.read(spark, data_dir))
    remaining_ids = set(texts)
    input_dtypes = docs.dtypes
    for (_, stage), removed_id in zip(corpus_pipeline.STAGES, [3, 4, 6, 7]):
        docs = frames.store(stage(spark, docs, data_dir))
        remaining_ids.remove(removed_id)
        assert docs.dtypes == input_dtypes and collect_sorted_rows(docs, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
    cleaned_doc = docs.filter("doc_id = 2").first()
    assert (cleaned_doc.text, cleaned_doc.n_chars) == (prose(50, 2), len(prose(50, 2)))

    training_mix_df = corpus_pipeline.mixed_for_training(spark, docs, data_dir)
    assert training_mix_df.columns == [*docs.columns, "epoch", "position"]
    counts_by_doc_id = dict(
        collect_sorted_rows(training_mix_df.groupBy("doc_id").count())
    )
    assert counts_by_doc_id.keys() == {1, 2, 5} and counts_by_doc_id[2] == 2


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, {})).collect() == []

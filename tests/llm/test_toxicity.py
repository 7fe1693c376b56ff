"""Tests for lexicon matching and learning. The insults and their obfuscations are synthetic."""

import math
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.lexicon import find_terms
from meterlake.llm.tables import DOCUMENTS, LABELS
from meterlake.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_documents,
)
from tests.builders import make_df, collect_sorted_rows, write_table
from tests.llm.texts import documents, prose


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    terms = ["idiot*", "loser", "worthless", "ass", "shut up", "coño"]
    exceptions = ["idiot proof"]
    expected = {
        "IDIOT, idiots and 1d10t!": {"idiot*": 3},
        "ídíót іdіоt ｉｄｉｏｔ id\u200biot": {"idiot*": 4},
        "a 1oser, a l0$er, loser$$$ but no ioser or closer": {"loser": 3},
        "worthle$$": {"worthless": 1},
        "Shut\n  up, shut-up": {"shut up": 2},
        "class 455 passes": {},
        "an idiot-proof idiot": {"idiot*": 1},
        "cono coño": {"coño": 1},
        "": {},
        None: {},
    }
    texts_df = make_df(spark, "text string", [(text,) for text in expected])
    matches = texts_df.select(
        "text", find_terms("text", terms, exceptions)["hits"]
    ).collect()
    assert {
        text: {terms[term_index]: count for term_index, count in hits}
        for text, hits in matches
    } == expected


def test_score_normalizes_hits_by_document_length(spark):
    lexicon = Lexicon({"bad": 2.0, "worse": 5.0}, bias=-3.0)
    rows = [
        (1, "bad worse " + prose(298, 0)),
        *[(None, None)] * 2,
        (2, ""),
        (3, "bad " * 200_000),
    ]
    scores_df = score_documents(documents(spark, rows), lexicon).select(
        "row.doc_id", "score", "terms"
    )
    bias_only_score = pytest.approx(1 / (1 + math.exp(3)))
    assert collect_sorted_rows(scores_df) == [
        *[(None, bias_only_score, [])] * 2,
        (1, pytest.approx(1 / (1 + math.exp(3 - 7 / 2))), ["bad", "worse"]),
        (2, bias_only_score, []),
        (3, 1.0, ["bad"]),
    ]


def test_filter_keeps_all_columns(spark):
    docs = documents(
        spark, [(1, "you are an idiot"), (2, "put it in the trash can"), (3, None)]
    )
    assert drop_toxic(docs).columns == docs.columns
    assert collect_sorted_rows(drop_toxic(docs), "doc_id") == [(2,), (3,)]
    assert drop_toxic(docs.limit(0), Lexicon({})).collect() == []


def test_learned_lexicon_generalizes_to_unseen_word_variants(spark):
    def make_text(doc_id: int) -> str:
        return prose(40, doc_id) + f" zorblat{'abcdefgh'[doc_id % 8]}" * (
            doc_id % 5 == 0
        )

    docs = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)] + [(None, None)]
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (1, None),
        (None, 1),
    ]
    labels = make_df(spark, "doc_id bigint, toxic bigint", label_rows * 2)
    unseen_docs = documents(
        spark, [(1, prose(40, "a") + " Z0rblatz"), (2, prose(40, "b"))]
    )
    assert collect_sorted_rows(
        drop_toxic(unseen_docs, learn_lexicon(docs, labels)), "doc_id"
    ) == [(2,)]
    assert learn_lexicon(docs, labels.filter("toxic = 0")) == ENGLISH_LEXICON


def test_prefix_of_single_toxic_term_is_not_learned_as_stem(spark):
    docs = documents(
        spark, [(n, prose(40, n) + " partzorb" * (n % 5 == 0)) for n in range(200)]
    )
    labels = make_df(
        spark, "doc_id bigint, toxic bigint", [(n, int(n % 5 == 0)) for n in range(200)]
    )
    unseen_docs = documents(
        spark, [(1, "you partzorb"), (2, "partners part at a party, " * 5)]
    )
    assert collect_sorted_rows(
        drop_toxic(unseen_docs, learn_lexicon(docs, labels)), "doc_id"
    ) == [(2,)]


def test_held_out_precision_and_recall_meet_thresholds(spark, large_sample_dir):
    scores_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    labeled_df = scores_df.join(LABELS.read(spark, large_sample_dir), "doc_id")
    actual_positives, predicted_positives, true_positives = labeled_df.agg(
        F.sum("toxic"), F.sum("predicted"), F.sum(F.col("toxic") * F.col("predicted"))
    ).first()
    assert (
        true_positives / actual_positives >= 0.85
        and true_positives / predicted_positives >= 0.95
    )


def test_held_out_labels_do_not_leak_into_lexicon(spark, sample_dir, tmp_path):
    labels = pq.read_table(LABELS.path_in(sample_dir)).to_pylist()
    flipped_labels = [
        (
            row["doc_id"],
            1,
            row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0),
        )
        for row in labels
    ]
    write_table(LABELS.path_in(str(tmp_path)), LABELS, flipped_labels)
    pq.write_table(
        pq.read_table(DOCUMENTS.path_in(sample_dir)), DOCUMENTS.path_in(str(tmp_path))
    )
    lexicon = queries.learn_toxicity_lexicon(spark, sample_dir)
    assert queries.learn_toxicity_lexicon(spark, str(tmp_path)) == lexicon

"""Test license scanning against brute-force search and on synthetically edited notices."""

import pytest

from meterlake.llm import queries
from meterlake.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from meterlake.llm.licenses import scan_licenses
from meterlake.llm.tables import DOCUMENTS
from meterlake.operators.lookup import BROADCAST_BYTES_SETTING
from meterlake.session import unless_set
from tests.builders import collect_sorted_rows, write_table
from tests.llm.brute_force import ALPHANUMERIC_TOKEN_PATTERN, tokenize_lowercase
from tests.llm.texts import documents, prose

LONGEST_TEMPLATE_BY_LABEL = {
    label: " ".join(tokenize_lowercase(text, ALPHANUMERIC_TOKEN_PATTERN))
    for label, text in TEMPLATES
}


def families(text: str | None) -> tuple:
    words, mentions = tokenize_lowercase(text, ALPHANUMERIC_TOKEN_PATTERN), []
    for label, name in FAMILY_NAMES:
        phrase = tokenize_lowercase(name, ALPHANUMERIC_TOKEN_PATTERN)
        mentions += [
            (n, label)
            for n in range(len(words))
            if words[n : n + len(phrase)] == phrase
        ]
    starts = [n for n, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_finds_all_license_family_mentions(spark, sample_dir, tmp_path):
    texts = [row.text for row in DOCUMENTS.read(spark, sample_dir).collect()]
    texts += [
        None,
        "",
        "cc",
        "CC-BY cc_by, cc cc by",
        "MİT license, mit licenses, émit license",
    ]
    texts += ["gnu general license public", prose(100_000, 0) + " Apache\nLICENSE"]
    texts += ["cc by " * 3_000]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    write_table(DOCUMENTS.path_in(str(tmp_path)), DOCUMENTS, rows)
    actual = collect_sorted_rows(queries.license_mentions(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == [
        (n, *families(text)) for n, text in enumerate(texts)
    ]
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == bool(labels)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_matches_edited_notices_but_not_fragments(spark, broadcast_bytes):
    mit_words = LONGEST_TEMPLATE_BY_LABEL["mit"].split()
    edited_words = [
        *mit_words[:20],
        "and",
        "so",
        "on",
        *mit_words[20:45],
        *mit_words[47:70],
        "other",
        *mit_words[71:],
    ]
    texts = [
        f"{prose(7, 0)} {' '.join(edited_words).upper()} {prose(9, 1)}",
        " ".join(mit_words[:30]),
        " ".join(reversed(mit_words)),
        f"{LONGEST_TEMPLATE_BY_LABEL['isc']} {LONGEST_TEMPLATE_BY_LABEL['isc']}",
        LONGEST_TEMPLATE_BY_LABEL["lgpl-3.0"],
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "MIT License"), (None, "MIT License")]
    )
    with unless_set(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = scan_licenses(docs_df).collect()
    spans = {
        n: [(m.label, m.first_word, m.end_word) for m in matches]
        for n, _, matches in actual
    }
    assert len(actual) == 7 and spans == {
        0: [("mit", 7, 7 + len(edited_words))],
        1: [],
        2: [],
        3: [("isc", 0, 34), ("isc", 34, 68)],
        4: [("lgpl-3.0", 0, 41), ("lgpl", 16, 21)],
        None: [("mit", 0, 2)],
    }
    [match] = next(row.matches for row in actual if row.doc_id == 0)
    assert 0.85 < match.similarity < 1


def test_custom_templates_and_empty_table(spark):
    templates = [LicenseTemplate("none", "?"), LicenseTemplate("single", "Copyleft")]
    docs_df = documents(spark, [(1, "copyleft!")])
    assert scan_licenses(docs_df, templates).first().matches[0].label == "single"
    assert scan_licenses(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="Templates must have"):
        scan_licenses(docs_df, templates[:1])

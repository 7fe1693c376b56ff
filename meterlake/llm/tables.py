"""Corpus input tables and their declared schemas."""

from meterlake.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
# Binary (0 or 1) labels for a subset of the documents.
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
# Benchmark test items that must be excluded from training data.
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

"""Tests for benchmark decontamination, checked against a brute-force n-gram scan."""

import pytest

from macrotide.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    mark_contamination,
    remove_contaminated_spans,
)
from macrotide.llm.queries import benchmark_contamination
from macrotide.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    connect_corpus,
    generate_text,
    tokenize,
)
from tests.support import assert_matches_sql, rows

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = generate_text("question", 30)


def brute_force_contamination(text, items):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text, WORD_PATTERN)) for item_id, item_text in items
    ):
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_windows", [8, 1000])
def test_matches_brute_force_on_contaminated_and_edge_case_texts(
    frame, numbered, max_broadcast_windows
):
    words = QUESTION.split()
    items = [
        (1, QUESTION),
        (2, " ".join(words[10:26])),
        (10, "Two, spaces"),
        (3, "ÄÖÜ"),
    ]
    items += [(4, None), (5, "?!"), (1, QUESTION)]
    texts = [
        *EDGE_CASE_TEXTS,
        "äöü two",
        " ".join(words[:12]),
        "_".join(words[:13]).upper().replace("É", "é"),
        f"{QUESTION}\n{QUESTION} and {' '.join(words[5:20])}",
        f"{generate_text(1, 247)} {' '.join(words[:13])}",
        f"{generate_text(1, 248)} {' '.join(words[:13])}",
        f"{generate_text('long', 100_000)} {QUESTION}",
    ]
    rule = ContaminationRule(max_broadcast_windows=max_broadcast_windows)
    marked_df = mark_contamination(numbered(texts), frame(ITEMS_SCHEMA, items), rule)
    actual = rows(marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-3:]] == [True, False, False]


def test_drop_contaminated_keeps_clean_rows_including_duplicates(frame):
    below_threshold = f"{generate_text(1, 1000)} {QUESTION}"
    docs = frame(
        DOCS_SCHEMA,
        [
            (1, QUESTION),
            (None, QUESTION),
            (1, "clean"),
            (1, "clean"),
            (None, None),
            (2, below_threshold),
        ],
    )
    clean_df = drop_contaminated(docs, frame(ITEMS_SCHEMA, [(None, QUESTION)]))
    assert rows(clean_df) == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
        (2, below_threshold),
    ]


def test_removes_contaminated_spans_from_text(frame, numbered):
    docs = numbered(
        [
            "(Before) Red, green; BLUE! After red green blue",
            "red green blue",
            "Red, green.",
            None,
        ]
    )
    cleaned_df = remove_contaminated_spans(
        docs, frame(ITEMS_SCHEMA, [(1, "red green blue")])
    )
    assert rows(cleaned_df) == [
        (0, "(Before) After "),
        (1, ""),
        (2, "Red, green."),
        (3, None),
    ]


def test_handles_empty_tables_and_preserves_extra_columns(
    frame, numbered, carries_extra_columns
):
    items = frame(ITEMS_SCHEMA, [(1, "a")])
    assert rows(mark_contamination(numbered([]), items)) == []
    without_items_df = mark_contamination(numbered(["a b"]), frame(ITEMS_SCHEMA))
    assert rows(without_items_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
    assert carries_extra_columns(
        numbered(["a", "b"]), lambda docs: mark_contamination(docs, items)
    )


def test_query_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, runs_no_python
):
    result = benchmark_contamination(spark, corpus_dir)
    assert assert_matches_sql(
        result, connect_corpus(corpus_dir), BENCHMARK_CONTAMINATION_SQL
    )

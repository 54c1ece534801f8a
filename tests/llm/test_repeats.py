"""Tests for exact substring deduplication, checked against a brute-force sliding-window scan."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrotide.llm import run_index
from macrotide.llm.batches import flatten_bytes
from macrotide.llm.queries import read_table, repeated_passages
from macrotide.llm.repeats import RepeatSettings, mark_repeats, remove_repeats
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)
from tests.support import rows

STRINGS_STRATEGY = st.lists(st.text("ab\0é", max_size=30), min_size=1, max_size=5)


def brute_force_repeated_spans(texts, width):
    """Return the repeated spans of each text and the bytes that remain after removing them."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                repeat_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", repeat_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask, strict=True)
                    if not is_repeated
                ),
            )
        )
    return results


def collect_repeated_spans(docs, **options):
    result = mark_repeats(docs, RepeatSettings(**options))
    return [row[1:] for row in rows(result, "doc_id", "repeated_spans", "kept_bytes")]


@settings(deadline=None, database=None)
@given(STRINGS_STRATEGY, st.integers(1, 12))
def test_matching_statistics_point_to_preceding_suffix(strings, max_length):
    index = run_index.RunLengthIndex(*flatten_bytes(pa.array(strings)))
    text = index.text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert run_index.build_suffix_array(index.text).tolist() == suffix_array

    pointers, lengths = index.matching_statistics(max_length)
    for prev_start, start in zip(suffix_array, suffix_array[1:], strict=False):
        assert pointers[start] == prev_start
        assert lengths[start] == min(
            max_length, len(os.path.commonprefix([text[prev_start:], text[start:]]))
        )


def test_duplicate_texts_add_few_bwt_runs():
    single_index, duplicated_index = (
        run_index.RunLengthIndex(*flatten_bytes(pa.array([generate_text(1, 300)] * n)))
        for n in (1, 50)
    )
    assert len(duplicated_index.heads) <= len(single_index.heads) + 50


def test_suffix_array_handles_text_too_long_for_packed_keys():
    symbols = np.append(np.random.default_rng(1).integers(0, 256, 1 << 21), 256)
    suffixes = run_index.build_suffix_array(symbols)
    prefix_keys = sum(
        symbols.take(suffixes + offset, mode="clip") << (9 * (5 - offset))
        for offset in range(6)
    )
    assert (np.diff(prefix_keys) >= 0).all() and (np.bincount(suffixes) == 1).all()


def test_matches_brute_force_on_repeated_and_edge_case_texts(numbered):
    base = generate_text("base", 2500)
    passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        replace_random_words(base, 1, 40),
        f"{generate_text(1, 30)} {passage} {generate_text(2, 30)} {passage}",
        *(
            "<just below and at the limit>".ljust(length, "_") + suffix
            for length in (99, 100)
            for suffix in "12"
        ),
        generate_text("long", 60_000),
    ]
    assert collect_repeated_spans(numbered(texts)) == brute_force_repeated_spans(
        texts, 100
    )


@pytest.mark.parametrize(
    "width, piece_windows, crowd", [(1, 7, 3), (9, 16, 2), (26, 50, 4)]
)
def test_chunking_settings_do_not_affect_results(numbered, width, piece_windows, crowd):
    rng = random.Random(width)
    fragments = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(12)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(60)]
    actual = collect_repeated_spans(
        numbered(texts), min_bytes=width, piece_windows=piece_windows, crowd=crowd
    )
    assert actual == brute_force_repeated_spans(texts, width)


def test_handles_skew_from_high_frequency_passage(numbered):
    texts = [
        f"{generate_text(n, 12)} {generate_text('hot', 40) * (n % 3 == 0)} {generate_text(-n - 1, 12)}"
        for n in range(1200)
    ]
    assert collect_repeated_spans(numbered(texts)) == brute_force_repeated_spans(
        texts, 100
    )


def test_handles_null_and_duplicate_ids(frame):
    text = generate_text(1, 40)
    result = mark_repeats(
        frame(DOCS_SCHEMA, [(None, text), *[(5, text)] * 600, (7, text), (7, "other")])
    )
    assert rows(result, "doc_id", "kept_bytes") == [
        (None, b""),
        *[(5, text.encode())] * 600,
        (7, b""),
        (7, b"other"),
    ]


def test_remove_repeats_keeps_valid_utf8_and_drops_emptied_documents(numbered):
    passage = generate_text(1, 40, "abc")
    texts = [f"é{passage}é", f"start ©{passage}è end", f" {passage}\n", None, ""]
    actual = rows(remove_repeats(numbered(texts)))
    assert actual == [(0, texts[0]), (1, "start  end"), (3, None), (4, "")]


def test_handles_empty_table_and_preserves_extra_columns(
    numbered, carries_extra_columns
):
    assert collect_repeated_spans(numbered([])) == []
    assert carries_extra_columns(numbered([generate_text(1, 40)] * 2), remove_repeats)


def test_query_matches_brute_force_on_sample_data(spark, corpus_dir):
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs,
            brute_force_repeated_spans([text for _, text in docs], 100),
            strict=True,
        )
    ]
    assert rows(repeated_passages(spark, corpus_dir)) == expected

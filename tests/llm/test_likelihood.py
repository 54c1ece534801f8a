"""Tests for lattice likelihoods, checked against a brute-force enumeration of all segmentations."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrotide.llm.lattice import Lattice, build_piece_trie
from macrotide.llm.likelihood import ScoringSettings, UnigramVocabulary, score_documents
from macrotide.llm.queries import (
    SCORING_FOLDS,
    document_likelihoods,
    is_held_out,
    read_table,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, tokenize
from tests.support import assert_same_rows, sort_rows, rows

PIECES = (
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b" ab",
    b"abab",
    "é".encode(),
    "bé".encode(),
)
WEIGHTS = np.arange(1, len(PIECES) + 1) ** 2.0
TOY_VOCABULARY = UnigramVocabulary(PIECES, np.log(WEIGHTS / WEIGHTS.sum()))
COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def enumerate_segmentations(data: bytes):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def score_segmentations(word, scores):
    return [
        (path, math.exp(scores[path].sum()))
        for path in enumerate_segmentations(f" {word}".encode())
    ]


def expected_counts(words, scores):
    counts = np.zeros(len(PIECES))
    for word in words:
        paths = score_segmentations(word, scores)
        for path, weight in paths:
            np.add.at(counts, path, weight / sum(weight for _, weight in paths))
    return counts


def brute_force_scores(docs, train_texts, em_steps):
    words = [word for text in train_texts for word in tokenize(text)]
    counts = Counter(words + [None] * len(train_texts))
    total, scores = counts.total(), TOY_VOCABULARY.scores
    for _ in range(em_steps):
        smoothed_counts = expected_counts(words, scores) + 1000 * np.exp(
            TOY_VOCABULARY.scores
        )
        scores = np.log(smoothed_counts / smoothed_counts.sum())
    eos_prob = (len(train_texts) + 0.5) / (total + 1)
    for doc_id, text in docs:
        tokens = [*tokenize(text), None]
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(
            math.log10(
                (1 - eos_prob)
                * sum(weight for _, weight in score_segmentations(word, scores))
            )
            for word in tokens[:-1]
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score, score + math.log10(eos_prob)


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=4))
def test_forward_backward_matches_brute_force(words):
    lattice = Lattice(build_piece_trie(PIECES), pa.array(words))
    marginals = [
        math.log(
            sum(
                weight for _, weight in score_segmentations(word, TOY_VOCABULARY.scores)
            )
        )
        for word in words
    ]
    assert lattice.log_marginals(TOY_VOCABULARY.scores) == pytest.approx(marginals)
    weighted_counts = lattice.expected_counts(
        TOY_VOCABULARY.scores, np.full(len(words), 3)
    )
    assert weighted_counts == pytest.approx(
        3 * expected_counts(words, TOY_VOCABULARY.scores)
    )


def test_million_byte_word_factorizes_at_forced_piece_boundaries():
    repeats = 200_000
    lattice = Lattice(build_piece_trie(PIECES), pa.array(["-" + "abab-" * repeats]))
    baseline, one_repeat = (
        math.log(
            sum(
                weight for _, weight in score_segmentations(word, TOY_VOCABULARY.scores)
            )
        )
        for word in ("-", "-abab-")
    )
    assert lattice.log_marginals(TOY_VOCABULARY.scores) == pytest.approx(
        [baseline + repeats * (one_repeat - baseline)]
    )
    baseline, one_repeat = (
        expected_counts([word], TOY_VOCABULARY.scores) for word in ("-", "-abab-")
    )
    actual = lattice.expected_counts(TOY_VOCABULARY.scores, np.ones(1))
    assert actual == pytest.approx(baseline + repeats * (one_repeat - baseline))


@pytest.mark.parametrize(
    "table_rows, em_steps, trained_below", [(0, 2, 12), (6, 0, 12), (1000, 1, 0)]
)
def test_scores_match_brute_force_on_edge_case_and_duplicate_rows(
    frame, table_rows, em_steps, trained_below
):
    texts = [
        *EDGE_CASE_TEXTS[:7],
        *(generate_text(seed, 12, "abAé") for seed in range(9)),
    ]
    docs = [*enumerate(texts), (3, "ab AB"), (3, "ab AB"), (None, "ab")]
    train_texts = [
        text for doc_id, text in docs if doc_id is not None and doc_id < trained_below
    ]
    options = ScoringSettings(em_steps=em_steps, table_rows=table_rows)
    scored_df = score_documents(
        frame(DOCS_SCHEMA, docs),
        TOY_VOCABULARY,
        F.col("doc_id") < trained_below,
        options,
    )
    assert_same_rows(
        rows(scored_df, *COLUMNS),
        sort_rows(brute_force_scores(docs, train_texts, em_steps)),
    )


def test_long_words_and_texts_do_not_underflow(numbered, piece_model):
    docs = numbered([*EDGE_CASE_TEXTS, "xy" * 10_000, generate_text("long", 60_000)])
    scores = rows(
        score_documents(docs, UnigramVocabulary.of(piece_model), F.col("doc_id") < 8),
        "score",
    )
    assert all(-math.inf < score < 0 for (score,) in scores)


def test_handles_empty_table_and_preserves_extra_columns(
    numbered, carries_extra_columns
):
    assert rows(score_documents(numbered([]), TOY_VOCABULARY, F.lit(True))) == []
    assert carries_extra_columns(
        numbered(["a"]), lambda docs: score_documents(docs, TOY_VOCABULARY, F.lit(True))
    )


def test_em_improves_held_out_likelihood(spark, corpus_dir, piece_model):
    vocabulary = UnigramVocabulary.of(piece_model)
    held_out = is_held_out(SCORING_FOLDS)
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    docs = read_table(spark, corpus_dir, "documents")
    baseline_df = score_documents(
        docs, vocabulary, ~held_out, ScoringSettings(em_steps=0)
    )
    fitted_df = document_likelihoods(spark, corpus_dir)
    before, after = (
        df.filter(held_out).agg(F.sum("score")).first()[0]
        for df in (baseline_df, fitted_df)
    )
    assert 0.9 * before < after < 0


def test_query_returns_expected_split_token_counts_and_base_score(spark, corpus_dir):
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    tokens_by_doc = {doc_id: [*tokenize(text), None] for doc_id, text in docs}
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    assert_same_rows(
        rows(document_likelihoods(spark, corpus_dir).drop("score")), expected
    )

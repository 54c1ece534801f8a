"""Test SpotSigs against a reference implementation with unhashed signatures."""

import re
from bisect import bisect
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrotide.llm.queries import fingerprint_groups, read_table
from macrotide.llm.spotsigs import (
    ANCHORS,
    SpotSigs,
    fingerprint,
    fingerprint_to_hex,
    jaccard_similarity,
    mark_matches,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    brute_force_jaccard_clusters,
    generate_text,
)
from tests.support import rows

TEXTS_STRATEGY = st.lists(
    st.sampled_from(["The", "a", "of", "cat,", "Élan", "dog", "Дом", "\n"]), max_size=14
).map(" ".join)


def signatures(text, distance=1, chain_length=3):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    spots = [
        i
        for i, word in enumerate(words)
        if word in ANCHORS or re.match("[^\0-\u033f\u2000-\u2fff]", word)
    ]
    content = [i for i, word in enumerate(words) if word not in ANCHORS]
    following = {
        spot: content[bisect(content, spot) + distance - 1 :: distance][:chain_length]
        for spot in spots
    }
    chains = Counter(
        tuple(words[i] for i in (spot, *rest))
        for spot, rest in following.items()
        if rest
    )
    signature_set = {
        (chain, occurrence)
        for chain, count in chains.items()
        for occurrence in range(count)
    }
    return signature_set or ({" ".join(words)} if words else set())


def generate_article(seed, n_sentences):
    return " ".join(
        f"the {generate_text((seed, i), 4, 'bcdfgklm')}" for i in range(n_sentences)
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 2), st.integers(1, 3))
def test_fingerprint_overlap_matches_reference_signatures(
    left, right, distance, chain_length
):
    hashed = SpotSigs(distance=distance, chain_length=chain_length).sets(
        pa.array([left, right])
    )
    expected = [signatures(text, distance, chain_length) for text in (left, right)]
    assert hashed.sizes.tolist() == [len(signature_set) for signature_set in expected]
    assert len(np.intersect1d(hashed.one(0), hashed.one(1))) == len(
        expected[0] & expected[1]
    )


def test_jaccard_similarity_ignores_boilerplate_and_prunes_by_length(frame):
    text = generate_article(1, 8)
    candidates = [
        f"Home | Login | Shop\n{text}",
        generate_article(1, 6),
        generate_article(1, 2),
        generate_article(2, 8),
        None,
    ]
    pairs = [
        *((n, text, candidate) for n, candidate in enumerate(candidates)),
        (5, None, "?"),
    ]
    pairs_df = frame("n int, one string, other string", pairs)
    left = fingerprint("one")
    right = fingerprint("other")
    scores_df = pairs_df.select(
        "n",
        jaccard_similarity(left, right).alias("exact"),
        jaccard_similarity(left, right, 0.75).alias("pruned"),
    )
    assert rows(scores_df) == [
        (0, 1, 1),
        (1, 0.75, 0.75),
        (2, 0.25, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, 1, 1),
    ]


def test_trailing_anchor_causes_no_false_positives_or_negatives():
    text = generate_text(1, 30, "абвгдежз")
    unrelated_text = generate_text(2, 30, "абвгдежз")
    hashed = SpotSigs().sets(
        pa.array([f"{text} a", f"{unrelated_text} a", text, "xq zw a", "kv pj a"])
    )
    overlaps = [
        len(np.intersect1d(hashed.one(left), hashed.one(right)))
        for left, right in ((0, 1), (0, 2), (3, 4))
    ]
    assert overlaps == [0, 29, 0] and hashed.sizes.tolist() == [29, 29, 29, 1, 1]


def test_fingerprint_to_hex_handles_edge_case_and_long_texts(numbered):
    long_text = " ".join(f"the word{i % 9000}" for i in range(20_000))
    hex_df = numbered([*EDGE_CASE_TEXTS, long_text]).select(
        "doc_id", fingerprint_to_hex(fingerprint(F.col("text")))
    )
    hashes_per_doc = [re.findall(r"\b[0-9a-f]{16}\b", text) for _, text in rows(hex_df)]
    assert [len(hashes) for hashes in hashes_per_doc] == [
        *(len(signatures(text)) for text in EDGE_CASE_TEXTS),
        20_000,
    ]


def test_mark_matches_agrees_with_brute_force_clusters(numbered):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_article(1, n) for n in (3, 5, 9, 15, 40)),
        *(replace_random_words(generate_article(2, 30), n, n) for n in range(40)),
    ]
    expected = brute_force_jaccard_clusters(
        dict(enumerate(map(signatures, texts))), 3, 5
    )
    matched_df = mark_matches(
        numbered(texts), SpotSigs(threshold=Fraction(3, 5), tile_weight=2000)
    )
    assert dict(rows(matched_df, "doc_id", "component_id")) == expected


def test_fingerprint_groups_query_matches_brute_force_on_sample_data(spark, corpus_dir):
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    signatures_by_doc = {doc_id: signatures(text) for doc_id, text in docs}
    clusters = brute_force_jaccard_clusters(signatures_by_doc, 3, 4)
    expected = [
        (doc_id, len(sigs), clusters[doc_id], clusters[doc_id] == doc_id)
        for doc_id, sigs in signatures_by_doc.items()
    ]
    assert rows(fingerprint_groups(spark, corpus_dir)) == expected
    assert 1 < len(set(clusters.values())) < len(docs)


def test_handles_duplicate_rows_empty_input_and_extra_columns(
    frame, numbered, carries_extra_columns
):
    docs_df = frame(DOCS_SCHEMA, [(2, "the end"), (2, "the end"), (None, "The end.")])
    assert rows(mark_matches(docs_df), "doc_id", "component_id", "kept") == [
        (None, 2, False),
        *[(2, 2, True)] * 2,
    ]
    assert rows(numbered([]).select(fingerprint("text"))) == []
    assert carries_extra_columns(docs_df, mark_matches)

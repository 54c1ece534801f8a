"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stop words are common in prose and rare in boilerplate such as menus and ads. Each occurrence of an *anchor*, such
as an article, forms a *signature* with the chain of content words that follows it, and a document's fingerprint is
the multiset of its signatures. Fingerprints are compared by multiset Jaccard similarity. This is bounded by the
ratio of their lengths, so fingerprints are partitioned by length and compared only within adjacent partitions.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    run_start_mask,
    word_first_bytes,
    list_array,
    segment_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    make_text_udf,
    hash_words,
)
from macrotide.llm.columns import bind_once
from macrotide.llm.linking import Sets, label_duplicate_groups

# The most common articles, auxiliaries, conjunctions, prepositions and pronouns in English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as at be been but by for from had has have in is it not of on or that the this to was were with
    als auch auf das dem den der des die ein eine einen für haben hat im ist mit nicht oder sich sind und von zu
    au aux avec dans de du elle en est et il la le les ont ou par pas pour que qui sont sur un une était
    con del el era es ha han las los no o para por se son una y
    """.split())

# A word is a run of ASCII alphanumeric characters and non-ASCII bytes.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead bytes of code points from U+0340 upward, excluding the punctuation and symbols in U+2000 to U+2FFF.
_IS_NON_LATIN_BYTE = np.array([byte >= 0xCD and byte != 0xE2 for byte in range(256)])


@dataclass(frozen=True)
class SpotSigs:
    """SpotSigs signature extraction and matching.

    A chain takes every ``distance``-th content word after its anchor, up to ``chain_length`` words or the end of the
    text. Content words are those not listed in ``anchors``. The list cannot cover every script, so words that start
    with a non-Latin character also act as anchors. An anchor with no following content word yields no signature, and a
    text with words but no signatures falls back to one hash of its whole word sequence. Two fingerprints match if their
    Jaccard similarity is at least ``threshold``.
    """

    anchors: tuple[str, ...] = ANCHORS
    distance: int = 1
    chain_length: int = 3
    threshold: Fraction = Fraction(3, 4)
    tile_weight: int = 1 << 18

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and min(self.distance, self.chain_length) > 0):
            raise ValueError(
                "threshold must lie strictly between 0 and 1, and distance and chain_length be positive"
            )

    def sets(self, texts: pa.Array) -> Sets:
        """Return each text's signature hashes. Duplicates are numbered by occurrence to make the multiset a set."""
        lowercased = pc.utf8_lower(texts)
        word_hashes, offsets = hash_words(lowercased, _IS_WORD_BYTE)
        word_docs = parent_indices(offsets)
        is_anchor = _is_in_word_list(word_hashes, self.anchors)
        content_positions = np.flatnonzero(~is_anchor)
        is_anchor |= _IS_NON_LATIN_BYTE[word_first_bytes(lowercased, _IS_WORD_BYTE)]

        anchor_positions = np.flatnonzero(is_anchor)
        signatures = word_hashes[anchor_positions]
        doc_ends = offsets[word_docs[anchor_positions] + 1]
        last_content_index = (
            np.searchsorted(content_positions, anchor_positions, "right") - 1
        )
        content_positions = np.append(content_positions, len(word_hashes))
        for step in range(1, self.chain_length + 1):
            chain_positions = content_positions.take(
                last_content_index + step * self.distance, mode="clip"
            )
            signatures = mix64(signatures) + word_hashes.take(
                chain_positions, mode="clip"
            ) * (chain_positions < doc_ends)
        has_chain = (
            content_positions.take(last_content_index + self.distance, mode="clip")
            < doc_ends
        )
        signatures = signatures[has_chain]
        signature_docs = word_docs[anchor_positions[has_chain]]

        fallback_docs = np.flatnonzero(
            (np.bincount(signature_docs, minlength=len(texts)) == 0)
            & (np.diff(offsets) > 0)
        )
        if len(fallback_docs):
            positions = (np.arange(len(word_hashes)) - offsets[word_docs]).view(
                np.uint64
            )
            doc_hashes = segment_sums(
                mix64(word_hashes + positions).view(np.int64), offsets
            ).view(np.uint64)
            signatures = np.append(signatures, doc_hashes[fallback_docs])
            signature_docs = np.append(signature_docs, fallback_docs)

        order = np.lexsort((signatures, signature_docs))
        signatures = signatures[order]
        signature_docs = signature_docs[order]
        rank = np.arange(len(order), dtype=np.uint64)
        occurrence_indices = rank - np.maximum.accumulate(
            rank * run_start_mask(signatures, signature_docs)
        )
        return Sets.of(
            mix64(mix64(signatures) + occurrence_indices),
            sizes_to_offsets(np.bincount(signature_docs, minlength=len(texts))),
        )

    def retained(self, sets: Sets) -> Sets:
        """Return ``sets`` unchanged, since all signatures are indexed."""
        return sets

    def least_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        """Return a lower bound on the overlap of a match, which is at least ``threshold`` of either fingerprint."""
        return np.maximum(1, np.floor(sizes * float(self.threshold)))

    def partitions(self, size: Column) -> Column:
        """Return the length partition for ``size`` and the next one.

        Partition bounds grow by a factor of ``1 / threshold``, so matches are in the same or adjacent partitions.
        """
        partition = F.floor(
            F.log(F.greatest(size, F.lit(1))) / (-math.log(self.threshold) + 1e-9)
        ).cast("int")
        return F.array(partition, partition + 1)

    def confirm(
        self,
        sets: Sets,
        retained: Sets,
        probe: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with ``probe`` meets the threshold.

        The inverted index holds complete fingerprints, so ``overlaps`` are exact intersection sizes.
        """
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        union_sizes = sets.sizes[probe] + sets.sizes[candidates] - overlaps
        return candidates[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]


DEFAULT_SPOTSIGS = SpotSigs()


def fingerprint(text: Column | str, method: SpotSigs = DEFAULT_SPOTSIGS) -> Column:
    """Return a text's signatures as a sorted array of hashes, which is empty if the text is null or has no words."""
    return make_text_udf(
        lambda: lambda texts: list_array(*method.sets(texts)), "array<long>"
    )(text)


def fingerprint_to_hex(signatures: Column) -> Column:
    """Format a fingerprint as a space-separated string with 16 hexadecimal digits per signature."""
    return F.lower(
        F.array_join(
            F.transform(
                signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            " ",
        )
    )


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``min_similarity``.

    Two empty fingerprints have similarity 1. Pairs whose length ratio is below ``min_similarity`` are pruned without
    comparing their signatures.
    """

    def compare(pair: Column) -> Column:
        sizes = F.size(pair["left"]), F.size(pair["right"])
        shorter = F.least(*sizes)
        longer = F.greatest(*sizes)
        similarity = bind_once(
            F.size(F.array_intersect(pair["left"], pair["right"])),
            lambda overlap: overlap / (sum(sizes) - overlap),
        )
        thresholded = bind_once(
            similarity,
            lambda jaccard: F.when(jaccard >= min_similarity, jaccard).otherwise(0.0),
        )
        return (
            F.when(longer == 0, 1.0)
            .when(shorter / longer < min_similarity, 0.0)
            .otherwise(thresholded)
        )

    return bind_once(F.struct(left.alias("left"), right.alias("right")), compare)


def mark_matches(docs: DataFrame, method: SpotSigs = DEFAULT_SPOTSIGS) -> DataFrame:
    """Label near-duplicate documents by adding ``n_signatures``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component of matches. The search is exact, and
    prunes candidates by length partition and by the rarest signatures (see ``linking``). An empty fingerprint matches
    nothing, and empty input gives empty output. Texts are never truncated; a fingerprint takes 8 bytes per signature.
    """
    return label_duplicate_groups(docs, method, "n_signatures")


def _is_in_word_list(word_hashes: np.ndarray, word_list: tuple[str, ...]) -> np.ndarray:
    lookup_hashes, _ = hash_words(
        pc.utf8_lower(pa.array([" ".join(word_list)])), _IS_WORD_BYTE
    )
    return pc.is_in(word_hashes, pa.array(lookup_hashes)).to_numpy(zero_copy_only=False)

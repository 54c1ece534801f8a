"""Near-duplicate detection with bottom-k MinHash sketches.

A single hash function maps a document's word shingles to 64-bit values, and the sketch retains the k smallest.
An inverted index of the retained values provides overlap counts (see ``linking``). The k smallest values across two
sketches are a uniform sample of the union of the two sets, so the fraction present in both estimates the Jaccard
similarity. Pairs whose estimate is above or close to the threshold are verified on their full sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    segment_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    hash_words,
)
from macrotide.llm.linking import Sets, keep_first_per_group, label_duplicate_groups

# Every byte except ASCII whitespace is part of a word.
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class BottomKMatcher:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle yields a single shingle
    of all its words, and a text with no words yields none. Verification removes all false positives. The false
    negative probability is below ``miss_rate`` for pairs exactly at the threshold, far lower for more similar pairs,
    and zero when the union of the two sets fits in one sketch.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    sketch_size: int = 128
    miss_rate: float = 1e-6
    tile_weight: int = 1 << 18

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.sketch_size) > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and the sizes must be positive"
            )

    def sets(self, texts: pa.Array) -> Sets:
        """Return the distinct shingle hashes of each text."""
        word_hashes, offsets = hash_words(pc.ascii_lower(texts), _IS_WORD_BYTE)
        word_counts = np.diff(offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(offsets[:-1], shingle_counts)
        ends = np.repeat(offsets[1:], shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.shingle_words):
            shingles = mix64(
                shingles
                + word_hashes.take(starts + step, mode="clip") * (starts + step < ends)
            )
        return Sets.of(shingles, sizes_to_offsets(shingle_counts))

    def retained(self, sets: Sets) -> Sets:
        """Return the bottom-k sketch of each set."""
        return sets.smallest(self.sketch_size)

    def least_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap required for each set size.

        The union of a set with a matching set has between ``size`` and ``size / threshold`` values.
        """
        sample_sizes = np.minimum(sizes, self.sketch_size)
        return np.maximum(
            1,
            np.floor(
                sample_sizes * self._least_estimates(sizes / float(self.threshold))
            ),
        )

    def partitions(self, size: Column) -> Column:
        """Assign every set to one partition, so sets of all sizes are compared."""
        return F.array(F.lit(0))

    def confirm(
        self,
        sets: Sets,
        retained: Sets,
        probe: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        """Filter candidates by estimated Jaccard similarity, then verify them with the exact similarity."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        sizes = sets.sizes
        max_union_sizes = (sizes[probe] + sizes[candidates]) / (1 + float(threshold))
        estimates = estimate_jaccard(
            retained.one(probe), retained.take(candidates), self.sketch_size
        )
        candidates = candidates[estimates >= self._least_estimates(max_union_sizes)]

        candidate_sets = sets.take(candidates)
        intersection_sizes = segment_sums(
            candidate_sets.locate_in(sets.one(probe))[0], candidate_sets.offsets
        )
        union_sizes = sizes[probe] + sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]

    def _least_estimates(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the lowest expected estimate for a true match (Serfling's bound for sampling without replacement)."""
        unsampled_fraction = 1 - (self.sketch_size - 1) / np.maximum(
            union_sizes, self.sketch_size
        )
        return float(self.threshold) - np.sqrt(
            unsampled_fraction * -np.log(self.miss_rate) / (2 * self.sketch_size)
        )


DEFAULT_MATCHER = BottomKMatcher()


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: Sets, sketch_size: int
) -> np.ndarray:
    """Estimate the Jaccard similarity between ``sketch`` and each of ``other_sketches``.

    The estimate is the fraction of the union's ``sketch_size`` smallest values that appear in both sketches.
    """
    is_shared, rank_in_sketch = other_sketches.locate_in(sketch)
    unshared_cumsum = sizes_to_offsets(~is_shared)
    rank_in_union = (
        rank_in_sketch
        + unshared_cumsum[:-1]
        - unshared_cumsum[
            other_sketches.offsets[parent_indices(other_sketches.offsets)]
        ]
    )
    union_sizes = len(sketch) + segment_sums(~is_shared, other_sketches.offsets)
    return segment_sums(
        is_shared & (rank_in_union < sketch_size), other_sketches.offsets
    ) / np.minimum(union_sizes, sketch_size)


def mark_near_duplicates(
    docs: DataFrame, matcher: BottomKMatcher = DEFAULT_MATCHER
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the group) and ``kept`` (true for that document).

    Null, empty and blank texts never match. A group of documents without ids has a null ``component_id``. If
    different texts share the minimum id, only the first in document order is kept. Empty input gives empty output.
    Texts are never truncated; each shingle set is stored in a single row at eight bytes per shingle.
    """
    return label_duplicate_groups(docs, matcher, "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, matcher: BottomKMatcher = DEFAULT_MATCHER
) -> DataFrame:
    """Keep exactly one row per group of near duplicates: the group's first document."""
    return keep_first_per_group(docs, matcher)

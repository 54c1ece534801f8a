"""Benchmark decontamination using a broadcast hash set of test n-grams. Uses only built-in Spark functions.

Texts are tokenized into *words*: runs of digits, letters and non-ASCII characters, with A to Z lowercased.
A *window* is an n-gram of ``window_words`` consecutive words from a benchmark item, or the entire item if shorter.
Window hashes are broadcast so that every corpus position can be looked up without a shuffle, and the few candidate
matches are then verified word by word. A word inside a verified window counts as a *hit*.

Null texts in either table have no words. Duplicate items count once, and all items with a null id count as one item.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.columns import (
    SPANS_TYPE,
    ascii_lower,
    map_span_gaps,
    document_key,
    bind_once,
    join_lookup,
    merge_spans,
    total_span_length,
    text_or_empty,
)
from macrotide.llm.scratch import ScratchDir

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has at least one hit and hits make up at least ``min_share`` of its words.

    ``max_broadcast_windows`` is an approximate cap on the number of hashes per broadcast. A larger benchmark is
    partitioned, and the corpus is scanned once per partition.
    """

    window_words: int = 13
    min_share: Fraction = Fraction(1, 20)
    max_broadcast_windows: int = 2_000_000

    def is_met(self, n_hit: Column, n_words: Column) -> Column:
        """Return whether ``n_hit`` hits out of ``n_words`` words meet the contamination threshold."""
        threshold = Fraction(self.min_share).limit_denominator(1_000_000)
        return (n_hit > 0) & (
            n_hit * threshold.denominator >= n_words * threshold.numerator
        )


DEFAULT_RULE = ContaminationRule()


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (ranges of word positions), ``n_hit``, ``item_ids`` and ``contaminated``.

    Empty input gives empty output, and an empty benchmark produces no hits. Texts are never truncated: each is scanned
    as a single row that holds its words and one hash per window.
    """
    hits = find_contaminated_spans(docs, benchmark, rule)
    joined, match_col = join_lookup(docs, document_key(), hits)
    spans = F.coalesce(F.col(match_col)["spans"], F.array().cast(SPANS_TYPE))
    item_ids = F.coalesce(
        F.col(match_col)["item_ids"], F.array().cast(hits.schema["item_ids"].dataType)
    )
    marked = joined.withColumns(
        {
            "n_words": _word_count(),
            "hit_spans": spans,
            "n_hit": total_span_length(spans),
            "item_ids": item_ids,
        }
    )
    return marked.withColumn(
        "contaminated", rule.is_met(F.col("n_hit"), F.col("n_words"))
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Filter out contaminated documents, leaving all other rows unchanged."""
    joined, match_col = join_lookup(
        docs, document_key(), find_contaminated_spans(docs, benchmark, rule)
    )
    return joined.filter(
        F.isnull(match_col)
        | ~rule.is_met(total_span_length(F.col(match_col)["spans"]), _word_count())
    ).drop(match_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Remove every hit word and its trailing separators from ``text``. Rows are kept even if the text becomes empty."""
    joined, match_col = join_lookup(
        docs, document_key(), find_contaminated_spans(docs, benchmark, rule)
    )

    def remove_hits(words: Column) -> Column:
        gaps = map_span_gaps(
            F.col(match_col)["spans"],
            F.size(words),
            lambda start, stop: F.slice(words, start + 1, stop - start),
        )
        return F.concat(
            F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
            F.array_join(F.flatten(gaps), ""),
        )

    cleaned = bind_once(
        F.regexp_extract_all("text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
        remove_hits,
    )
    return joined.withColumn(
        "text", F.when(F.isnull(match_col), F.col("text")).otherwise(cleaned)
    ).drop(match_col)


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``key``, hit ``spans`` and matching ``item_ids`` of each document with hits. Runs eagerly."""
    with ScratchDir(docs.sparkSession, "contamination") as scratch:
        windows = scratch.table(build_benchmark_ngrams(benchmark, rule.window_words))
        n_windows, min_length = windows.agg(
            F.count("*"), F.min(F.size("window"))
        ).first()
        n_parts = max(1, math.ceil(n_windows / rule.max_broadcast_windows))
        candidates = [
            scratch.table(
                _scan(
                    docs,
                    windows.filter(f"pmod(xxhash64(window), {n_parts}) = {part}"),
                    min_length or 1,
                )
            )
            for part in range(n_parts)
        ]
        verified = reduce(DataFrame.unionByName, candidates).join(windows, "window")
        return scratch.result(
            verified.groupBy("key").agg(
                merge_spans(
                    F.expr("collect_set(struct(start, start + size(window) as stop))")
                ).alias("spans"),
                F.expr(
                    "sort_array(array_distinct(flatten(collect_set(item_ids)))) as item_ids"
                ),
            )
        )


def build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` in the benchmark (``item_id``, ``text``) with the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    exploded = items.withColumn(
        "first",
        F.expr(f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))"),
    )
    windows = exploded.groupBy(F.slice("words", "first", window_words).alias("window"))
    return windows.agg(F.collect_set(F.struct("item_id"))["item_id"].alias("item_ids"))


def _scan(docs: DataFrame, windows: DataFrame, min_length: int) -> DataFrame:
    """Return the corpus positions (``key``, ``start``, ``window``) whose hash matches a benchmark window.

    Windows vary in length, so each position is first joined on the hash of its ``min_length``-word prefix. This
    yields the candidate window lengths to check, so nearly all positions need only a single lookup.
    """
    prefixes = windows.selectExpr(
        f"xxhash64(slice(window, 1, {min_length})) as opening", "size(window) as length"
    )
    hashes = windows.selectExpr("xxhash64(window) as hash")
    positions = docs.select(
        document_key().alias("key"), _words().alias("words")
    ).select("key", "words", F.posexplode_outer("words").alias("start", "word"))
    matches_prefix = F.expr(
        f"xxhash64(slice(words, start + 1, {min_length})) = opening"
    )
    return (
        positions.join(F.broadcast(prefixes.distinct()), matches_prefix)
        .selectExpr("key", "start", "slice(words, start + 1, length) as window")
        .join(F.broadcast(hashes), F.expr("xxhash64(window) = hash"), "left_semi")
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")

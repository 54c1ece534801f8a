"""Language-model scoring: a document's marginal probability over all its segmentations into subword pieces.

A document is split into words on ASCII whitespace, with A to Z lowercased, and terminated by an end-of-sequence (EOS)
token. The model is a unigram distribution over the pieces of an existing vocabulary. Pieces never cross word boundaries,
so a document's lattice factorizes by word, and the forward algorithm runs once per distinct word in the corpus.
Scores for frequent words are then looked up in a size-limited broadcast table, and the rest are fetched with a join.

A smoothed word-unigram score is also computed as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    SLICE_BYTES,
    list_array,
    segment_sums,
    sizes_to_offsets,
    slice_rows_by_size,
    struct_array,
    make_text_udf,
)
from macrotide.llm.columns import document_key, join_lookup
from macrotide.llm.lattice import Lattice, build_piece_trie
from macrotide.llm.pieces import WORD_BOUNDARY_MARKER, PieceModel
from macrotide.llm.scratch import ScratchDir
from macrotide.llm.word_tables import (
    MAX_BROADCAST_WORDS,
    WORD_SLICE_BYTES,
    broadcast_rows,
    count_words,
    select_most_frequent,
)

_BASE_SMOOTHING = 0.5
# Per-word columns that are summed for each document.
_SCORE_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class UnigramVocabulary:
    """Distinct pieces as bytes, with a space as the word boundary marker, and their natural-log probabilities."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> "UnigramVocabulary":
        """Build a vocabulary from a SentencePiece model, adding any missing single bytes at the minimum score.

        Unigram model scores are already log probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to log probabilities using Zipf's law.
        """
        processor = model.processor()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids), np.float64)
        if np.all(scores == np.round(scores)):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        encoded_pieces = (
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece in processor.id_to_piece(ids)
        )
        score_by_piece = {bytes([byte]): scores.min() for byte in range(256)} | dict(
            zip(encoded_pieces, scores, strict=True)
        )
        pieces = tuple(piece for piece in score_by_piece if b" " not in piece[1:])
        scores = np.array([score_by_piece[piece] for piece in pieces])
        return cls(pieces, scores - np.logaddexp.reduce(scores))


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for fitting the vocabulary's scores to the training documents. The set of pieces is fixed.

    Each of the ``em_steps`` re-estimates the scores from expected piece counts, using the initial scores as a prior
    with a total pseudo-count of ``prior_pieces``. With zero steps, the initial scores are used unchanged.
    ``table_rows`` caps the size of the broadcast table and does not affect results.
    """

    em_steps: int = 2
    prior_pieces: float = 1000.0
    table_rows: int = MAX_BROADCAST_WORDS


DEFAULT_SCORING = ScoringSettings()


def score_documents(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    is_training: Column,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Score all documents, training only on the rows where ``is_training`` is true. Runs eagerly.

    Adds ``n_tokens`` (words plus EOS), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and
    ``score``, the last two as log10 probabilities. A null text is treated as empty and has only the EOS token. Training
    rows are not deduplicated. With no training rows, the vocabulary's initial scores are used. Empty input gives empty
    output. Texts are scored in log space without truncation, so each text's words must fit in a single task's memory.
    """
    spark = docs.sparkSession
    trie = spark.sparkContext.broadcast(build_piece_trie(vocabulary.pieces))
    is_training = F.coalesce(is_training, F.lit(False))
    train_counts = count_words(docs.filter(is_training), lambda: _words).withColumn(
        "trained", F.col("n")
    )
    holdout_counts = count_words(docs.filter(~is_training), lambda: _words).withColumn(
        "trained", F.lit(0)
    )

    with ScratchDir(spark, "likelihood") as scratch:
        counts = train_counts.unionByName(holdout_counts).groupBy("word")
        counts = scratch.table(
            counts.agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))
        )
        n_train_docs = docs.filter(is_training).count()
        n_train_words, n_distinct = counts.selectExpr(
            "coalesce(sum(trained), 0)", "count_if(trained > 0)"
        ).first()
        train_tokens = n_train_words + n_train_docs
        base_total = train_tokens + _BASE_SMOOTHING * (
            n_distinct + (n_train_docs > 0) + 1
        )
        eos_probability = (n_train_docs + 0.5) / (train_tokens + 1)

        fitted = _fit_vocabulary(
            vocabulary, trie, counts.filter("trained > 0"), settings
        )
        log_marginal = make_text_udf(
            lambda scores=fitted.scores: partial(_log_marginals, trie, scores), "double"
        )
        word_scores = scratch.table(
            counts.select(
                "word",
                "n",
                (F.col("trained") > 0).cast("long").alias("n_known"),
                F.log10((F.col("trained") + _BASE_SMOOTHING) / base_total).alias(
                    "base_score"
                ),
                (
                    (log_marginal("word") + math.log1p(-eos_probability)) / math.log(10)
                ).alias("score"),
            )
        )
        doc_scores = scratch.result(
            _sum_word_scores(docs, word_scores, settings, scratch)
        )

    joined, match_col = join_lookup(docs, document_key(), doc_scores)
    word_totals = F.col(match_col)
    return joined.withColumns(
        {
            "n_tokens": word_totals["n_words"] + 1,
            "n_known": word_totals["n_known"] + int(n_train_docs > 0),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "base_score": word_totals["base_score"]
            + math.log10((n_train_docs + _BASE_SMOOTHING) / base_total),
            "score": word_totals["score"] + math.log10(eos_probability),
        }
    ).drop(match_col)


def _fit_vocabulary(
    prior: UnigramVocabulary,
    trie: Broadcast,
    words: DataFrame,
    settings: ScoringSettings,
) -> UnigramVocabulary:
    """Run expectation-maximization over the distinct training words, collecting only one count per piece to the driver."""
    scores = prior.scores
    for _ in range(settings.em_steps):
        partial_counts = words.select("word", "trained").mapInArrow(
            partial(_expected_piece_counts, trie, scores), "piece long, n double"
        )
        expected = partial_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = settings.prior_pieces * np.exp(prior.scores)
        counts[expected["piece"].to_numpy()] += expected["n"].to_numpy()
        scores = np.log(counts / counts.sum())
    return replace(prior, scores=scores)


def _sum_word_scores(
    docs: DataFrame, words: DataFrame, settings: ScoringSettings, scratch: ScratchDir
) -> DataFrame:
    """Return each document's ``key``, ``n_words`` and the score columns summed over its words."""
    frequent = broadcast_rows(select_most_frequent(words, settings.table_rows))
    result_type = "n_words long, n_known long, base_score double, score double, rare array<string>"
    sum_frequent = make_text_udf(
        lambda: partial(_sum_frequent_word_scores, frequent.value),
        result_type,
        WORD_SLICE_BYTES,
    )
    indexed_docs = docs.select(
        document_key().alias("key"),
        F.monotonically_increasing_id().alias("row"),
        "text",
    )
    partial_sums = scratch.table(
        indexed_docs.withColumn("sums", sum_frequent("text")).select(
            "key", "row", "sums.*"
        )
    )

    rare_scores = (
        partial_sums.select("row", F.explode("rare").alias("word"))
        .join(words, "word")
        .select("row", *_SCORE_COLUMNS)
    )
    totals = (
        rare_scores.unionByName(partial_sums.select("row", *_SCORE_COLUMNS))
        .groupBy("row")
        .agg(*(F.sum(c).alias(c) for c in _SCORE_COLUMNS))
    )
    return (
        partial_sums.select("key", "row", "n_words")
        .dropDuplicates(["key"])
        .join(totals, "row")
        .drop("row")
    )


def _words(texts: pa.Array) -> pa.ListArray:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    return _keep(tokens, pc.binary_length(tokens.flatten()).to_numpy() > 0)


def _keep(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    return list_array(
        lists.flatten().filter(mask),
        sizes_to_offsets(segment_sums(mask, lists.offsets.to_numpy())),
    )


def _log_marginals(trie: Broadcast, scores: np.ndarray, words: pa.Array) -> pa.Array:
    return pa.array(Lattice(trie.value, words).log_marginals(scores))


def _expected_piece_counts(
    trie: Broadcast, scores: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(scores))
    for batch in batches:
        for row_slice in slice_rows_by_size(
            pc.binary_length(batch["word"]).to_numpy(), SLICE_BYTES
        ):
            words = batch[row_slice]
            counts += Lattice(trie.value, words["word"]).expected_counts(
                scores, words["trained"].to_numpy()
            )
    piece_ids = np.flatnonzero(counts)
    yield pa.record_batch({"piece": piece_ids, "n": counts[piece_ids]})


def _sum_frequent_word_scores(frequent: pa.Table, texts: pa.Array) -> pa.Array:
    """For each text, sum the score columns of the words found in ``frequent`` and list the remaining rare words."""
    words = _words(texts)
    offsets = words.offsets.to_numpy()
    indices = pc.index_in(words.flatten(), frequent["word"])
    sums = {
        c: segment_sums(frequent[c].take(indices).fill_null(0).to_numpy(), offsets)
        for c in _SCORE_COLUMNS
    }
    rare_words = _keep(words, indices.is_null().to_numpy(zero_copy_only=False))
    return struct_array(
        n_words=np.diff(offsets).astype(np.int64), **sums, rare=rare_words
    )

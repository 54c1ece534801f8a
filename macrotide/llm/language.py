"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are normalized to lowercase letters and marks, with each run of other characters collapsed to a single space.
N-grams are hashed into a fixed number of buckets, so the size of the model matrix does not grow with the corpus.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    limit_arrow_batch_size,
    segment_sums,
    sizes_to_offsets,
    struct_array,
    make_text_udf,
    slice_texts,
)
from macrotide.llm.columns import bounded_sample, bind_once, with_struct_fields

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
# Fibonacci hashing multiplier: odd, with well-mixed bits, and approximately 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """The sorted language labels, their log priors, and a language-by-bucket matrix of log probabilities.

    ``usual_scores`` holds the mean leave-one-out log probability of each language's training n-grams.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    usual_scores: np.ndarray


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 100_000,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the full ``text`` and ``lang`` of at most ``max_documents`` document ids, sampled by id hash.

    Rows with a null text, a null language or no letters are ignored, so the model may contain no languages.
    The model is broadcast at half a megabyte per language, so ``max_languages`` caps the number of labels.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    sample = bounded_sample(
        labelled.filter("lang is not null"), max_documents, "doc_id"
    ).select("lang", "text")
    languages = sorted(
        row.lang for row in sample.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has more distinct values than max_languages, which is {max_languages}"
        )

    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, languages), "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), (1 << _BUCKET_BITS) + 1))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    observed_ids = np.flatnonzero(counts[:, -1])
    doc_counts = counts[observed_ids, -1]
    ngram_counts = counts[observed_ids, :-1]
    totals = (ngram_counts + smoothing).sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages[language_id] for language_id in observed_ids),
        np.log(doc_counts / doc_counts.sum()),
        np.log((ngram_counts + smoothing) / totals).astype(np.float32),
        (
            ngram_counts
            * np.log((np.maximum(ngram_counts - 1, 0) + smoothing) / totals)
        ).sum(axis=1)
        / ngram_counts.sum(axis=1),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Ties are broken by language order. Null texts and texts without letters are labelled ``und`` with a score of 0,
    as are all texts if the model has no languages. Empty input gives empty output. Scoring uses about 40 bytes of
    memory per character.

    The posterior only ranks the model's languages, so ``fit`` is added as a goodness-of-fit measure for the prediction.
    It is the mean n-gram log probability, scaled to 1 for the training texts and 0 for uniformly random n-grams.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, model), "lang_pred", "score", "fit"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    min_fit: float = 0.6,
) -> DataFrame:
    """Keep documents in ``languages`` (default: all of the model's languages) that meet ``min_score`` and ``min_fit``.

    Texts without letters are always dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = list(model.languages if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        is_confident = (
            (prediction["score"] > 0)
            & (prediction["score"] >= min_score)
            & (prediction["fit"] >= min_fit)
        )
        return prediction["lang_pred"].isin(allowed_languages) & is_confident

    return docs.filter(bind_once(_prediction_column(docs, model), is_accepted))


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(0.0).alias("fit"),
        )
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    scale = np.array([model.log_probabilities.mean(axis=1), model.usual_scores])
    predict = partial(_predict, model.languages, model.log_priors, scale)
    return make_text_udf(
        lambda: partial(predict, matrix.value),
        "lang_pred string, score double, fit double",
    )("text")


def _predict(
    languages: tuple[str, ...],
    log_priors: np.ndarray,
    scale: np.ndarray,
    matrix: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    """Classify a slice of texts by multiplying their sparse n-gram counts by the log-probability matrix."""
    characters, offsets, has_letter = _normalize_texts(texts)
    log_joint = np.repeat(log_priors[:, None], len(texts), axis=1)
    ngram_counts = np.zeros(len(texts))
    for buckets, row_offsets in _ngram_buckets(characters, offsets):
        ngram_counts += np.diff(row_offsets)
        for language_id, log_probabilities in enumerate(matrix):
            log_joint[language_id] += segment_sums(
                log_probabilities.take(buckets), row_offsets
            )
    best = log_joint.argmax(axis=0)
    random_baseline, training_mean = scale[:, best]
    gain = (log_joint.max(axis=0) - log_priors[best]) / ngram_counts - random_baseline
    return struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(
            np.where(has_letter, best, len(languages))
        ),
        score=has_letter / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
        fit=has_letter * gain / np.maximum(training_mean - random_baseline, 1e-9),
    )


def _count_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero n-gram counts by language and bucket. The last matrix column holds document counts."""
    counts = np.zeros((len(languages), (1 << _BUCKET_BITS) + 1), np.int64)
    for batch in batches:
        labels = batch["lang"].to_numpy(zero_copy_only=False)
        for language in set(labels):
            language_counts = counts[languages.index(language)]
            for texts in slice_texts(batch["text"].filter(labels == language)):
                characters, offsets, has_letter = _normalize_texts(texts)
                language_counts[-1] += has_letter.sum()
                for buckets, row_offsets in _ngram_buckets(characters, offsets):
                    np.add.at(
                        language_counts,
                        buckets[np.repeat(has_letter, np.diff(row_offsets))],
                        1,
                    )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "n": counts.flat[nonzero_cells]})


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points of the space-padded texts, their offsets, and a mask of texts containing a letter."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )

    unique_points = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(unique_points[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(unique_points[-1] + 1, bool)
    for character in map(chr, unique_points):
        if unicodedata.category(character)[0] in "LM":
            char_map[ord(character)], is_letter[ord(character)] = (
                ord(character.lower()[0]),
                character.isalpha(),
            )

    characters = char_map.take(code_points)
    keep = characters != _SPACE
    keep[1:] |= characters[:-1] != _SPACE
    keep[offsets[:-1]] = True
    return (
        characters[keep],
        sizes_to_offsets(segment_sums(keep, offsets)),
        segment_sums(is_letter.take(code_points), offsets) > 0,
    )


def _ngram_buckets(
    characters: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the column indices and row offsets of a text-by-bucket matrix in CSR format."""
    hashes = np.zeros(len(characters), np.uint32)
    within_text = np.ones(len(characters), bool)
    sizes = np.diff(offsets)
    for step in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(characters, -step)
        ) * _HASH_MULTIPLIER
        yield (hashes[within_text] >> (32 - _BUCKET_BITS)).astype(
            np.intp
        ), sizes_to_offsets(np.maximum(sizes - step, 0))
        within_text[(offsets[1:] - step - 1)[sizes > step]] = False

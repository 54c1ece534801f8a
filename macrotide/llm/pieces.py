"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

SentencePiece replaces whitespace with a word boundary marker. If no vocabulary piece has a marker after another
character, pieces cannot cross word boundaries, so a text's ids are the concatenated ids of its *chunks* (a run of
markers plus the following word). The encoder therefore counts the chunks in the corpus, segments each distinct
chunk once, and joins its ids back to every occurrence.

The join needs no shuffle. A bounded table of the most frequent chunks, which covers most occurrences, is broadcast.
The remaining rare chunks are segmented map-side, once per distinct chunk in each batch slice.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from macrotide.llm.batches import (
    BatchFunction,
    limit_arrow_batch_size,
    flatten_bytes,
    flatten_lists,
    list_array,
    struct_array,
    make_text_udf,
)
from macrotide.llm.columns import with_struct_fields
from macrotide.llm.scratch import ScratchDir
from macrotide.llm.word_tables import (
    MAX_BROADCAST_WORDS,
    WORD_SLICE_BYTES,
    broadcast_rows,
    count_words,
    select_most_frequent,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# When appended to a serialized model, this overrides its normalizer_spec (field 3): no character map (2), no dummy
# prefix (3) and no removal of extra whitespace (4).
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model. It is shipped with each task, so executors do not need the model file."""

    proto: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "PieceModel":
        """Load a model file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def processor(self) -> SentencePieceProcessor:
        """Create a standard SentencePiece processor for raw text."""
        return SentencePieceProcessor(model_proto=self.proto)

    def segmenter(self) -> SentencePieceProcessor:
        """Create a processor for text that is already normalized and has word boundary markers."""
        return SentencePieceProcessor(model_proto=self.proto + _NO_NORMALIZATION)

    def keeps_words_apart(self) -> bool:
        """Return whether the boundary marker is itself a piece and never follows another character within a piece."""
        processor = self.processor()
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        return WORD_BOUNDARY_MARKER in pieces and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_end: bool = True,
    table_rows: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``ids``, identical to SentencePiece's encoding of the full ``text``, followed by the EOS id if ``add_end``.

    Null text is treated as empty. ``table_rows`` limits the size of the broadcast chunk table and does not affect
    the output. Raises ``ValueError`` if the vocabulary has pieces that cross word boundaries. Empty input gives empty
    output. Texts are never truncated, so each must fit in a task's memory along with its chunks and ids.
    """
    encode_udf = make_text_udf(
        _build_encoder_factory(docs, model, add_end, table_rows),
        "array<int>",
        WORD_SLICE_BYTES,
    )
    return docs.withColumn("ids", encode_udf("text"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the SentencePiece decoding of ``ids``. Control ids are skipped; null ``ids`` give empty text."""
    limit_arrow_batch_size(encoded.sparkSession)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(model.processor(), id_lists)

    return encoded.withColumn("decoded", F.arrow_udf(decode_batch, "string")("ids"))


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single UDF, using one Python worker per task instead of two."""
    make_encoder = _build_encoder_factory(docs, model, True, MAX_BROADCAST_WORDS)

    def make_round_trip_fn() -> BatchFunction:
        encode_batch = make_encoder()
        processor = model.processor()
        return lambda texts: struct_array(
            ids=(ids := encode_batch(texts)), decoded=_decode(processor, ids)
        )

    round_trip_udf = make_text_udf(
        make_round_trip_fn, "ids array<int>, decoded string", WORD_SLICE_BYTES
    )
    return with_struct_fields(docs, round_trip_udf("text"), "ids", "decoded")


def _build_encoder_factory(
    docs: DataFrame, model: PieceModel, add_end: bool, table_rows: int
) -> Callable[[], BatchFunction]:
    """Build and broadcast the corpus's chunk table, and return a factory for per-task encoders that use it."""
    if not model.keeps_words_apart():
        raise ValueError(
            "this vocabulary has pieces that cross white space, so texts cannot be encoded by chunks"
        )
    segment_udf = make_text_udf(
        lambda: partial(_segment, model.segmenter()), "array<int>"
    )
    counts = count_words(docs, lambda: partial(_split_into_chunks, model.processor()))
    with ScratchDir(docs.sparkSession, "chunks") as scratch:
        chunks = scratch.table(counts.groupBy("word").agg(F.sum("n").alias("n")))
        table = broadcast_rows(
            select_most_frequent(chunks, table_rows).select(
                "word", segment_udf("word").alias("ids")
            )
        )
    return lambda: partial(
        _encode_texts, model.processor(), model.segmenter(), table.value, add_end
    )


def _decode(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return pa.array(
        [
            processor.decode(row_ids) if len(row_ids) else ""
            for row_ids in np.split(ids, offsets[1:-1])
        ],
        pa.string(),
    )


def _split_into_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> pa.ListArray:
    """Normalize the texts, adding word boundary markers, and split them before each run of markers."""
    data, offsets = flatten_bytes(
        pa.array([processor.normalize(text) for text in texts.to_pylist()], pa.string())
    )
    first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
    marker_starts = np.flatnonzero(data == first_byte)
    marker_starts = marker_starts[
        (data[marker_starts + 1] == second_byte)
        & (data[marker_starts + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return list_array(chunks, np.searchsorted(boundaries, offsets))


def _segment(segmenter: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    return pa.array(
        segmenter.encode(chunks.to_pylist(), num_threads=1) if len(chunks) else [],
        pa.list_(pa.int32()),
    )


def _encode_texts(
    processor: SentencePieceProcessor,
    segmenter: SentencePieceProcessor,
    table: pa.Table,
    add_end: bool,
    texts: pa.Array,
) -> pa.Array:
    """Look up the slice's distinct chunks, segment those missing from the table, and concatenate each text's ids."""
    chunks = _split_into_chunks(processor, texts)
    dict_encoded = chunks.flatten().dictionary_encode()
    row_indices = (
        pc.index_in(dict_encoded.dictionary, table["word"])
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    missing = np.flatnonzero(row_indices < 0)
    row_indices[missing] = len(table) + np.arange(len(missing))
    missing_chunk_ids = _segment(segmenter, dict_encoded.dictionary.take(missing))
    all_chunk_ids = pa.concat_arrays(
        [*table["ids"].cast(missing_chunk_ids.type).chunks, missing_chunk_ids]
    )

    ids, chunk_offsets = flatten_lists(
        all_chunk_ids.take(row_indices[dict_encoded.indices.to_numpy()])
    )
    offsets = chunk_offsets[chunks.offsets.to_numpy()]
    if add_end:
        ids = np.insert(ids, offsets[1:], processor.eos_id())
        offsets = offsets + np.arange(len(offsets))
    return list_array(ids, offsets)

"""Tests for SentencePiece encoding and decoding, checked against the library's output on whole texts."""

import hashlib

import pytest

from macrotide.llm.pieces import WORD_BOUNDARY_MARKER, PieceModel, decode, encode
from macrotide.llm.queries import piece_round_trip, read_table
from macrotide.llm.word_tables import select_most_frequent
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import rows

# Appending this to a serialized model enables remove_extra_whitespaces (field 4 of normalizer_spec).
TRIMMING_NORMALIZER_SPEC = b"\x1a\x02\x20\x01"


def append_piece(model: PieceModel, piece: str) -> PieceModel:
    field = b"\x0a" + bytes([len(piece.encode())]) + piece.encode()
    return PieceModel(model.proto + b"\x0a" + bytes([len(field)]) + field)


@pytest.mark.parametrize(
    "table_rows, change",
    [(0, b""), (40, b""), (1 << 18, b""), (40, TRIMMING_NORMALIZER_SPEC)],
)
def test_encode_and_decode_match_sentencepiece(
    numbered, piece_model, table_rows, change
):
    model = PieceModel(piece_model.proto + change)
    whitespace_texts = [
        generate_text(seed, 20, f"the  {WORD_BOUNDARY_MARKER}\n\r;é🙂")
        for seed in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        *(f"a{' ' * n}b{' ' * n}" for n in range(40)),
        generate_text("long", 60_000),
    ]
    processor = model.processor()
    expected = [processor.encode(text or "", add_eos=True) for text in texts]
    actual = rows(
        decode(encode(numbered(texts), model, table_rows=table_rows), model),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == [
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in enumerate(expected)
    ]


def test_round_trip_without_eos_handles_null_and_duplicate_rows(frame, piece_model):
    encoded_df = encode(
        frame(DOCS_SCHEMA, [(None, " a  b"), (1, None), (1, None)]),
        piece_model,
        add_end=False,
    )
    assert rows(
        decode(encoded_df, piece_model).selectExpr("doc_id", "size(ids) > 0", "decoded")
    ) == [
        (None, True, " a  b"),
        *[(1, False, "")] * 2,
    ]
    assert rows(decode(frame("ids array<int>", [(None,)]), piece_model), "decoded") == [
        ("",)
    ]


def test_rejects_pieces_that_cross_word_boundaries(numbered, piece_model):
    with pytest.raises(ValueError, match="cross white space"):
        encode(
            numbered(["of the"]),
            append_piece(piece_model, f"of{WORD_BOUNDARY_MARKER}the"),
        )


def test_broadcast_word_table_size_is_bounded(frame):
    words = frame(
        "word string, n long",
        [("x" * 100, 99), ("a", 50), ("b", 7), ("c", 7), ("d", 1)],
    )
    selected = [rows(select_most_frequent(words, limit), "word") for limit in (0, 2, 3)]
    assert selected == [[], [("a",)], [("a",), ("b",), ("c",)]]


def test_handles_empty_table_and_preserves_extra_columns(
    numbered, piece_model, carries_extra_columns
):
    assert rows(decode(encode(numbered([]), piece_model), piece_model)) == []
    assert carries_extra_columns(
        numbered(["a"]), lambda docs: decode(encode(docs, piece_model), piece_model)
    )


def test_query_matches_sentencepiece_on_sample_data(spark, corpus_dir, piece_model):
    def compute_count_and_digests(text):
        ids = processor.encode(text, add_eos=True)
        outputs = (" ".join(map(str, ids)), processor.decode(ids))
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    processor = piece_model.processor()
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    assert rows(piece_round_trip(spark, corpus_dir)) == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in docs
    ]

"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macrotide.llm.scratch import ScratchDir
from macrotide.session import materialize
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 40)
PASSAGE = generate_text("passage", 60)
BASE = generate_text("base", 200)


@pytest.fixture
def folder(frame, tmp_path):
    frame("item_id long, text string", [(1, QUESTION)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_filters_expected_documents_and_preserves_clean_ones(
    spark, frame, folder, piece_model
):
    texts = {
        0: BASE,
        1: None,
        2: "12 34",
        3: BASE,
        4: replace_random_words(BASE, 1, 2),
        5: f"{generate_text(5, 80)}.{PASSAGE}",
        6: f"{generate_text(6, 80)},{PASSAGE}",
        7: f"{generate_text(7, 80)} {QUESTION}",
        None: generate_text(8, 80),
    }
    input_rows = [
        (doc_id, text, "xx" if doc_id else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = frame(DOCUMENTS_SCHEMA, input_rows + input_rows[:1]).withColumns(
        {"key": F.lit(1), "score": F.lit(2), "kept": F.lit(3)}
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), name)
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert ids_by_stage == [
        [None, 0, 0, 3, 4, 5, 6, 7],
        [None, 0, 5, 6, 7],
        [None, 0, 5, 6, 7],
        *[[None, 0, 5, 6]] * 2,
    ]

    texts[6] = f"{generate_text(6, 80)},"
    for doc_id, text, n_chars, ids, *extra in rows(
        docs, "doc_id", "text", "n_chars", "ids", "key", "score", "kept"
    ):
        assert (text, n_chars, extra) == (texts[doc_id], len(texts[doc_id]), [1, 2, 3])
        assert ids == piece_model.processor().encode(text, add_eos=True)


def test_preserves_long_text_and_existing_decoded_column(spark, frame, folder):
    long_text = generate_text("long", 150_000)
    docs = frame(
        f"{DOCUMENTS_SCHEMA}, decoded string",
        [(0, long_text, "xx", None, len(long_text), "mine")],
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder), "text", "decoded", "lossless") == [
        (long_text, "mine", True)
    ]


def test_handles_empty_corpus(spark, frame, folder):
    frame(DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []


def test_scratch_dir_deletes_only_intermediate_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchDir(spark, "test") as scratch:
        intermediate_df = scratch.table(spark.range(3))
        result_df = scratch.result(spark.range(3))
        raise ZeroDivisionError
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3

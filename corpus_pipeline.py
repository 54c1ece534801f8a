"""Corpus pipeline: language filtering, near and substring deduplication, benchmark decontamination, tokenization.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last
preserve the input columns. Empty tables and extra columns are passed through. No stage truncates text, so a task
needs memory of some tens of times the size of its longest document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.columns import unique_column_name, text_or_empty
from macrotide.llm.decontamination import drop_contaminated
from macrotide.llm.language import filter_by_language
from macrotide.llm.minhash import drop_near_duplicates
from macrotide.llm.pieces import PieceModel, encode_and_decode
from macrotide.llm.queries import PIECE_MODEL, train_corpus_language_model, read_table
from macrotide.llm.repeats import remove_repeats
from macrotide.session import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a labelled language."""
    return filter_by_language(docs, train_corpus_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each group of exact or near duplicates. Texts without words are never grouped."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages of 100 bytes or more, and drop documents left empty as a result."""
    deduped_df = remove_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ``ids`` (including EOS), ``n_tokens``, and a ``lossless`` round-trip flag.

    Null text is treated as empty. The decoded text is not included in the output.
    """
    token_stats = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.col("decoded") == text_or_empty(),
    }
    temp_names = {
        name: unique_column_name(docs, "given")
        for name in docs.columns
        if name.lower() == "decoded"
    }
    encoded_df = encode_and_decode(
        docs.withColumnsRenamed(temp_names), PieceModel.load(PIECE_MODEL)
    ).withColumns(token_stats)
    return encoded_df.drop("decoded").withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

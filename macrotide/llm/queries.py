"""Queries that run each operator on a full table of a corpus directory, with production settings.

The directory contains ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
Long outputs are returned as digests and vectors are converted to fixed point, so two runs can be compared exactly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.columns import total_span_length, text_or_empty
from macrotide.llm.decontamination import mark_contamination
from macrotide.llm.extraction import extract_text, train_extraction_model
from macrotide.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from macrotide.llm.likelihood import UnigramVocabulary, score_documents
from macrotide.llm.minhash import mark_near_duplicates
from macrotide.llm.pieces import PieceModel, encode_and_decode
from macrotide.llm.repeats import mark_repeats
from macrotide.llm.reputation import UrlRule, classify_urls, url_path
from macrotide.llm.resharding import Layout, reshard, row_bytes
from macrotide.llm.search import find_top_k_matches
from macrotide.llm.spotsigs import mark_matches
from macrotide.llm.vectors import to_fixed_point
from macrotide.llm.whitening import fit_whitening, identity_error, whiten
from macrotide.session import materialize, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 8
LANGUAGE_FOLDS = 3
SCORING_FOLDS = 5
QUERY_STRIDE = 50
TOP_K = 5
NUM_COMPONENTS = 8

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(_path(data_dir, name))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold held out from training. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents' labels, excluding the held-out fold."""
    return train_language_model(docs.filter(~is_held_out(LANGUAGE_FOLDS)))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on the pages that mark up their article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_text(pages, train_extraction_model(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location after resharding into eight byte-balanced shards, co-locating identical texts."""
    source = Layout.adopt(spark, _path(data_dir, "documents"), NUM_SHARDS)
    resharded = reshard(
        source,
        [1] * NUM_SHARDS,
        new_scratch_path(spark, "shards"),
        group=text_or_empty(),
    ).layout
    return resharded.rows().select(
        "doc_id",
        row_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the URL rules, falling back to host reputation.

    Pages join to labels on the document id at the end of the URL path. Toxic or low-quality documents count as bad.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").filter(
        "quality is not null or toxic is not null"
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality <=> 0 or toxic <=> 1) as bad")
    )
    url_doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(?:\.\w+|/)?$", 1
    ).try_cast("long")
    url_labels = pages.select("url", url_doc_id.alias("doc_id")).join(
        doc_labels, "doc_id"
    )
    verdicts = classify_urls(pages, url_labels, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) as long) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "contaminated",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its EOS-terminated SentencePiece ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), PieceModel.load(PIECE_MODEL)
    ).selectExpr(
        "doc_id",
        "cast(size(ids) as long) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ' '), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100+ bytes that occur earlier in the corpus, and hash the remaining bytes."""
    return mark_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(F.col("repeated_spans")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with near-duplicate prose, using a SpotSigs similarity threshold of 0.75."""
    matched = mark_matches(read_table(spark, data_dir, "documents"))
    return matched.select("doc_id", "n_signatures", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, train_corpus_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out(LANGUAGE_FOLDS).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a similarity threshold of 0.75."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "coalesce(doc_id = component_id, kept) as kept",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the subword lattice, plus a baseline. A fifth are held out."""
    held_out = is_held_out(SCORING_FOLDS)
    vocabulary = UnigramVocabulary.of(PieceModel.load(PIECE_MODEL))
    scored = score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, ~held_out
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every 50th one, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", to_fixed_point("embedding", 256)
    )
    return find_top_k_matches(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, TOP_K
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first eight whitened components, with inputs as positive integers in steps of 1/1024.

    ``deviation`` is the squared distance from the mean times ``n`` squared. It is exact, or null on 64-bit overflow.
    """
    quantized = to_fixed_point("embedding", 1024, 100_000).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    model = fit_whitening(vectors, NUM_COMPONENTS)
    n = F.lit(model.n).cast("long")
    sums = F.lit(model.sums).try_cast("array<long>")
    centered = F.zip_with(
        "embedding",
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(n, F.zeroifnull(x)), total),
    )
    deviation = F.aggregate(
        centered,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )

    whitened = materialize(
        whiten(vectors, model).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        ),
        "whitened",
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained)[F.col("axis")].alias("explained"),
        F.lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
    )


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"

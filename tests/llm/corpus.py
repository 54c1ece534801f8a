"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "x",
    "  Two  spaces  ",
    "line\r\nbreaks\n\nand\ttabs",
    "no\N{NO-BREAK SPACE}break \N{LOWER ONE EIGHTH BLOCK}marker\N{LOWER ONE EIGHTH BLOCK} nul\0byte",
    "ÄÖÜ İstanbul ΟΔΟΣ straße",
    "汉字没有空格 🙂🙂 \N{REPLACEMENT CHARACTER}",
    "12345 !!! ...",
    "a" * 3000,
    "ab " * 1500,
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in the text and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def brute_force_jaccard_clusters(
    sets: dict[int, set], numerator: int = 3, denominator: int = 4
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component.

    Two IDs are linked if the Jaccard similarity of their sets is at least ``numerator / denominator``.
    """
    clusters = {doc_id: doc_id for doc_id in sets}
    for left_id, left in sets.items():
        for right_id, right in sets.items():
            in_different_clusters = clusters[left_id] != clusters[right_id]
            if (
                in_different_clusters
                and left
                and denominator * len(left & right) >= numerator * len(left | right)
            ):
                min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
                clusters = {
                    doc_id: min_id if cluster == max_id else cluster
                    for doc_id, cluster in clusters.items()
                }
    return clusters


def connect_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with views over the documents and benchmark tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection

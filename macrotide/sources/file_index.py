"""Index mapping each economy to the files that contain its rows, for both stored and exported tables.

Each entry has ``table_name``, ``economy_id``, ``file``, the file size (``n_bytes``), and the row count (``n_rows``)
and checksum (``digest``) of the economy's rows in that file.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.digests import sum_hashes, row_hash
from macrotide.operators.reshaping import union_all
from macrotide.operators.selection import JoinPrefilter
from macrotide.session import create_local_df
from macrotide.vocabulary import ECONOMY_KEYS

FILE_KEY = ("table_name", "file")
TABLE_ECONOMY_KEY = ("table_name", *ECONOMY_KEYS)


def index_files(
    scans: Mapping[str, DataFrame], base_dir: str, tables_to_hash: Collection[str] = ()
) -> DataFrame:
    """Build index entries from direct file scans of tables, with paths starting at ``base_dir``.

    For tables not in ``tables_to_hash``, only the economy key is read.
    """
    partial_totals = union_all(
        derive_columns(
            _compute_partial_totals(scan, name in tables_to_hash),
            table_name=F.lit(name),
        )
        for name, scan in scans.items()
    )
    with_paths = derive_columns(
        partial_totals,
        file=F.max("file").over(
            Window.partitionBy("table_name", "file_key", "n_bytes")
        ),
    )
    agg_exprs = alias_columns(n_rows="sum(n_rows)", digest="sum(digest)")
    entries = (
        with_paths.groupBy(*TABLE_ECONOMY_KEY, "file", "n_bytes", "file_key")
        .agg(*agg_exprs)
        .drop("file_key")
    )
    return derive_columns(
        entries,
        file=f"concat('{base_dir}/', substring_index(file, '/{base_dir}/', -1))",
    )


def compute_economy_digests(entries: DataFrame) -> DataFrame:
    """Compute one digest per table and economy, independent of how the rows are split across files."""
    return entries.groupBy(*TABLE_ECONOMY_KEY).agg(*alias_columns(digest="sum(digest)"))


def exclude_files(entries: DataFrame, files: Collection[str]) -> DataFrame:
    """Filter out the index entries for the given files."""
    if not files:
        return entries
    excluded_df = create_local_df(
        entries.sparkSession, [(file,) for file in files], "file string"
    )
    return JoinPrefilter(excluded_df, ["file"], "left_anti", count=len(files)).of(
        entries
    )


def file_sizes_by_table(entries: DataFrame) -> dict[str, dict[str, int]]:
    """Collect file sizes in bytes by table. The result scales with the number of files, not of economies."""
    file_sizes = {}
    for table, file, n_bytes in sorted(
        entries.select(*FILE_KEY, "n_bytes").distinct().collect()
    ):
        file_sizes.setdefault(table, {})[file] = n_bytes
    return file_sizes


def _compute_partial_totals(scan: DataFrame, hash_rows: bool) -> DataFrame:
    """Compute partial counts and digests by economy and ``file_key``. At least one row per file has ``file`` set.

    A path is several times larger than a row, so if the format exposes a row index, only the first row of each
    file carries the path.
    """
    has_row_index = "row_index" in scan.select("_metadata.*").columns
    path_expr = (
        "if(_metadata.row_index = 0, _metadata.file_path, null)"
        if has_row_index
        else "_metadata.file_path"
    )
    file_columns = {
        "file_key": "xxhash64(_metadata.file_path)",
        "file": path_expr,
        "n_bytes": "_metadata.file_size",
    }
    rows = scan.select(
        *ECONOMY_KEYS,
        *alias_columns(
            file_columns, hash=row_hash(scan.columns) if hash_rows else "0L"
        ),
    )
    return rows.groupBy(*ECONOMY_KEYS, *file_columns).agg(
        *alias_columns(n_rows="count(*)", digest=sum_hashes("hash"))
    )

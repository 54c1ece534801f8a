"""The raw folder: a landing zone that stores provider documents exactly as received.

A batch is one fetch of one series. Within an economy, its files have these paths::

    statistics/series_id=<ID>/ingested_at=<DATE>/{response.json.gz, series_meta.json.gz, manifest.json}
    equities/symbol=<ID>/ingested_at=<DATE>/{response.json.gz, manifest.json}

Jobs read the folder as a table with one row per file: ``economy_id, file_path, modified_at, file_text``.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.functions.columns import Expression, derive_columns, alias_columns
from macrotide.functions.documents import sha256_hex
from macrotide.functions.months import truncate_to_month
from macrotide.functions.text import read_date
from macrotide.operators.reshaping import stack_columns, union_all
from macrotide.operators.selection import JoinPrefilter
from macrotide.session import create_empty_df, materialize
from macrotide.sources.inputs import SCHEMAS
from macrotide.sources.store import TableStore
from macrotide.vocabulary import BATCH_KEYS, ECONOMY_KEYS, EQUITIES, STATISTICS

RESPONSE_FILE = "response.json.gz"
METADATA_FILE = "series_meta.json.gz"
MANIFEST_FILE = "manifest.json"
FILE_COLUMNS = (*ECONOMY_KEYS, "file_path", "modified_at", "file_text")
MODIFIED_AT = (
    "convert_timezone('UTC', cast(_metadata.file_modification_time as timestamp_ntz))"
)

_SERIES_PREFIXES = {STATISTICS: "statistics/series_id=", EQUITIES: "equities/symbol="}
_SERIES_PREFIX_PATTERN = "|".join(_SERIES_PREFIXES.values())
_BATCH_PATH_PATTERN = (
    rf"(?s)\A(?:{_SERIES_PREFIX_PATTERN})(.*)/ingested_at=([^/]*)/[^/]*\z"
)
_PROVIDER_SQL = "substring_index(file_path, '/', 1)"


def add_path_columns(files: DataFrame) -> DataFrame:
    """Parse ``file_path`` into ``folder``, ``file_name``, ``provider``, ``series_id`` and ``ingested_at``.

    ``folder`` is null for a path without a slash. ``ingested_at`` is null unless the file is
    directly inside a batch folder with a valid date.
    """
    parsed = derive_columns(
        files,
        folder=F.when(
            F.expr("contains(file_path, '/')"),
            F.regexp_replace("file_path", r"/[^/]*\z", ""),
        ),
        file_name="substring_index(file_path, '/', -1)",
        provider=_PROVIDER_SQL,
        series_id=F.regexp_extract("file_path", _BATCH_PATH_PATTERN, 1),
        ingested_at=F.regexp_extract("file_path", _BATCH_PATH_PATTERN, 2),
    )
    return derive_columns(parsed, ingested_at=read_date("ingested_at"))


def series_landed_on(files: DataFrame, ingested_at: date) -> DataFrame:
    """Return each distinct economy, provider and series with a file of any kind in its folder for the given date."""
    folder_pattern = rf"(?s)\A(?:{_SERIES_PREFIX_PATTERN})(.*?)/ingested_at={ingested_at.isoformat()}/"
    landed_files = files.filter(F.col("file_path").rlike(folder_pattern))
    series_columns = alias_columns(
        provider=_PROVIDER_SQL,
        series_id=F.regexp_extract("file_path", folder_pattern, 1),
    )
    return landed_files.select(*ECONOMY_KEYS, *series_columns).distinct()


def build_batch_files(
    batches: DataFrame, provider: str, file_contents: Mapping[str, Expression]
) -> DataFrame:
    """Build one row per batch and file from a mapping of file name to content. Requires a ``retrieved_at`` column."""
    files = stack_columns(
        batches, [*BATCH_KEYS, "retrieved_at"], "file_name", "file_text", file_contents
    )
    files = derive_columns(files, provider=F.lit(provider))
    return derive_columns(
        files, file_path=batch_path(), modified_at="retrieved_at"
    ).select(*FILE_COLUMNS)


def batch_path() -> Column:
    """Build the economy-relative path from ``provider``, ``series_id``, ``ingested_at`` and ``file_name``."""
    when_clauses = " ".join(
        f"when '{provider}' then '{prefix}'"
        for provider, prefix in _SERIES_PREFIXES.items()
    )
    return F.expr(
        f"concat(case provider {when_clauses} end, series_id, '/ingested_at=', ingested_at, '/', file_name)"
    )


def build_index_entries(
    files: DataFrame, delivery: int, is_full_fetch: bool
) -> DataFrame:
    """Add the parsed path columns and all raw index columns except ``pack`` and ``position``."""
    return derive_columns(
        _with_folder_and_digest(files),
        delivery=F.lit(delivery),
        is_full_fetch=F.lit(is_full_fetch),
    )


def scan_tree(spark: SparkSession, root: str, economy_id: int) -> DataFrame:
    """Read one economy's raw folder from a directory tree with one file per document.

    Top-level provider directories may have any name: the provider is inferred from ``series_id=`` or ``symbol=``.
    """
    files = spark.read.text(str(root), wholetext=True, recursiveFileLookup=True)
    # The file path is a URI, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    decoded_path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    relative_path = F.substring_index(decoded_path, "/", -3)
    provider = F.when(relative_path.startswith("symbol="), EQUITIES).otherwise(
        STATISTICS
    )
    return files.select(
        *alias_columns(
            economy_id=F.lit(economy_id).cast("bigint"),
            file_path=F.concat_ws("/", provider, relative_path),
            modified_at=MODIFIED_AT,
            file_text="value",
        )
    )


class RawFolder:
    """Raw document storage written by the ingestion jobs.

    One file per document would create billions of small files. Documents are instead combined into *packs*:
    gzipped JSON Lines files with one document per line, partitioned by month. Each run appends one *delivery*,
    which is committed atomically and replaces only the batches it contains.

    A Parquet index, also partitioned by month, records each document's path, digest, delivery and pack. It is used
    to determine which files have landed and which are superseded, so only the required packs are read.

    Compaction rewrites the documents into packs partitioned by ingestion date and compressed in small blocks, and
    merges the indexes of all deliveries. An entry's ``position`` then identifies the block containing the document.
    Externally landed files can also be compacted. They are assigned delivery 0, which supersedes nothing.
    """

    _PACKS, _INDEX = "raw", "raw_index"
    _BLOCK_PACKS, _WHOLE_INDEX = "raw_packs", "raw_packs_index"
    _PACK_SCHEMA = f"{SCHEMAS['landed_files']}, series_id string, ingested_at date"
    _BLOCK_SCHEMA = f"{SCHEMAS['landed_files']}, delivery int, is_full_fetch boolean, position bigint"
    _INDEX_SCHEMA = """
        economy_id bigint, provider string, series_id string, ingested_at date, folder string, file_path string,
        sha256 string, delivery int, is_full_fetch boolean, pack string, position bigint"""

    def __init__(self, store: TableStore):
        self._store = store

    def land(self, files: DataFrame, is_full_fetch: bool = False) -> DataFrame:
        """Append a delivery and return its files as stored. The delivery becomes visible once its index is written.

        Batches from a full fetch also supersede the archived batches for the same dates.
        """
        documents = derive_columns(
            add_path_columns(files).select(*FILE_COLUMNS, "series_id", "ingested_at"),
            _month_partition_column(),
        )
        # Gzip is not splittable, so a single task reads each pack. Rebalance to bound the pack size.
        writer = (
            documents.hint("rebalance", *_month_partition_column())
            .write.format("json")
            .partitionBy(*_month_partition_column())
        )
        delivery = self._store.commit(
            self._PACKS, writer.option("compression", "gzip"), self.last_delivery() + 1
        )

        stored_files = self._scan_lines([delivery.folder])
        self._write_index(
            self._parts()[-1],
            build_index_entries(stored_files, delivery.number, is_full_fetch),
            delivery.number,
        )
        return stored_files.select(*FILE_COLUMNS)

    def compact(
        self,
        files: DataFrame | None = None,
        ingested_at: date | None = None,
        block_bytes: int = 1 << 20,
    ) -> None:
        """Compact all deliveries, or those of one ingestion date, into block-compressed packs, and add ``files``.

        An added file replaces any previously added at the same path, and the rest of its batch is rewritten into the
        same pack. This is a no-op if there is nothing to compact. Readers use the old packs until the index is written.
        """
        needs_compaction = F.isnull("position") & (
            F.lit(True)
            if ingested_at is None
            else F.col("ingested_at").eqNullSafe(ingested_at)
        )
        if files is None and self.index().filter(needs_compaction).isEmpty():
            return
        files = (
            create_empty_df(self._store.spark, SCHEMAS["landed_files"])
            if files is None
            else materialize(files, "tree")
        )
        new_entries = build_index_entries(files, 0, is_full_fetch=False)
        join_keys = [*ECONOMY_KEYS, "folder", "delivery"]
        updated_batches = derive_columns(
            new_entries.select(*join_keys).distinct(), has_grown="true"
        )
        entries = derive_columns(
            self.index().join(updated_batches, join_keys, "left"),
            moves=needs_compaction | F.isnotnull("has_grown"),
        )
        entries_to_rewrite = entries.filter("moves").join(
            new_entries, [*ECONOMY_KEYS, "file_path", "delivery"], "left_anti"
        )

        version_number = self.last_delivery() + 1
        documents = new_entries.unionByName(
            _with_folder_and_digest(self.open(entries_to_rewrite)).drop("pack")
        )
        pack_version = self._store.commit(
            self._BLOCK_PACKS, _block_writer(documents, block_bytes), version_number
        )
        index_schema = StructType.fromDDL(self._INDEX_SCHEMA)
        compacted_entries = _with_folder_and_digest(
            self._scan_blocks([pack_version.folder])
        ).to(index_schema)
        merged_index = compacted_entries.unionByName(
            entries.filter("not moves").to(index_schema)
        )
        self._write_index(
            self._WHOLE_INDEX,
            merged_index.hint("rebalance", "ingested_at"),
            version_number,
        )

    def last_delivery(self) -> int:
        """Return the version number of the latest delivery or compaction, or 0 if there is none."""
        return max(
            (
                version.number
                for table in self._parts()
                for version in self._store.versions(table)
            ),
            default=0,
        )

    def index(self, ingested_at: date | None = None) -> DataFrame:
        """Return the index entries of all deliveries, optionally filtered to one ingestion date."""
        compacted_versions, incremental_versions = map(
            self._store.versions, self._parts()
        )
        folders = [
            version.folder
            for version in (*compacted_versions[-1:], *incremental_versions)
        ]
        if ingested_at is not None:
            partition_paths = (
                f"{folder}/ingested_month={ingested_at.replace(day=1)}"
                for folder in folders
            )
            folders = list(filter(self._store.matching, partition_paths))
        if not folders:
            return create_empty_df(self._store.spark, self._INDEX_SCHEMA)
        entries = self._store.spark.read.schema(self._INDEX_SCHEMA).parquet(
            *folders, recursiveFileLookup=True
        )
        return (
            entries
            if ingested_at is None
            else entries.filter(F.col("ingested_at") == ingested_at)
        )

    def current(self, ingested_at: date | None = None) -> DataFrame:
        """Return the entries of each folder's latest delivery. ``is_full_fetch`` is true if any of its deliveries was."""
        folder_window = Window.partitionBy(*ECONOMY_KEYS, "folder")
        latest_delivery = F.max("delivery").over(folder_window)
        any_full_fetch = F.max("is_full_fetch").over(folder_window)
        return (
            derive_columns(
                self.index(ingested_at),
                newest=latest_delivery,
                is_full_fetch=any_full_fetch,
            )
            .filter("delivery = newest")
            .drop("newest")
        )

    def paths_on(
        self, ingested_at: date, external_files: DataFrame | None = None
    ) -> DataFrame:
        """List the economy and path of the given date's files and all ``external_files``, without reading any pack."""
        listings = [
            self.index(ingested_at),
            *([] if external_files is None else [external_files]),
        ]
        return union_all(
            listing.select(*ECONOMY_KEYS, "file_path") for listing in listings
        )

    def files(
        self, external_files: DataFrame | None = None, entries: DataFrame | None = None
    ) -> DataFrame:
        """Return the files for ``entries`` (default: all current entries), materialized once in scratch storage.

        The result also includes any ``external_files`` that have not been compacted or superseded by a delivery.
        """
        if external_files is not None and not self.last_delivery():
            return external_files
        stored_files = materialize(
            self.open(self.current() if entries is None else entries).select(
                *FILE_COLUMNS
            ),
            "raw-files",
        )
        return (
            stored_files
            if external_files is None
            else stored_files.unionByName(self.not_held(external_files))
        )

    def not_held(self, external_files: DataFrame) -> DataFrame:
        """Return the ``external_files`` that have not been compacted and whose folder no delivery has superseded."""
        if not self.last_delivery():
            return external_files
        remaining = _with_folder_and_digest(external_files)
        for delivery_filter, join_key in (
            ("delivery > 0", "folder"),
            ("delivery = 0", "file_path"),
        ):
            indexed_keys = (
                self.index().filter(delivery_filter).select(*ECONOMY_KEYS, join_key)
            )
            remaining = JoinPrefilter(
                indexed_keys, [*ECONOMY_KEYS, join_key], "left_anti"
            ).of(remaining)
        return remaining.select(*FILE_COLUMNS)

    def batch(self, economy_id: int, series_id: str, ingested_at: date) -> DataFrame:
        """Return the current files of one batch, reading only its pack or, if compacted, only its blocks."""
        series_filter = (F.col("economy_id") == economy_id) & (
            F.col("series_id") == series_id
        )
        return self.open(self.current(ingested_at).filter(series_filter)).select(
            *FILE_COLUMNS
        )

    def open(self, entries: DataFrame) -> DataFrame:
        """Read the files referenced by index entries, with ``pack``, ``delivery`` and ``is_full_fetch`` columns."""
        pack_stats = (
            entries.groupBy("pack")
            .agg(
                *alias_columns(
                    first="min(position)", last="max(position)", n="count(*)"
                )
            )
            .collect()
        )
        root = self._store.root
        join_keys = [*ECONOMY_KEYS, "file_path", "pack", "position"]
        scans = [
            create_empty_df(
                self._store.spark,
                f"{SCHEMAS['landed_files']}, pack string, position bigint",
            )
        ]
        if uncompacted_paths := [
            f"{root}/{self._PACKS}/{row.pack}"
            for row in pack_stats
            if row.first is None
        ]:
            scans.append(
                derive_columns(self._scan_lines(uncompacted_paths), position="0L")
            )
        if compacted_packs := [row for row in pack_stats if row.first is not None]:
            min_position = min(row.first for row in compacted_packs)
            max_position = max(row.last for row in compacted_packs)
            documents = self._scan_blocks(
                [f"{root}/{self._BLOCK_PACKS}/{row.pack}" for row in compacted_packs]
            )
            scans.append(
                documents.filter(F.col("position").between(min_position, max_position))
            )
        requested_entries = entries.select(
            *join_keys, "delivery", "is_full_fetch"
        ).fillna(0, ["position"])
        prefilter = JoinPrefilter(
            requested_entries,
            join_keys,
            "inner",
            count=sum(row.n for row in pack_stats),
        )
        scanned_files = union_all(
            scan.select(*FILE_COLUMNS, "pack", "position") for scan in scans
        )
        return prefilter.of(scanned_files).drop("position")

    def _parts(self) -> tuple[str, str]:
        """Return the table names of the compacted index and the initially empty incremental index that follows it."""
        compacted_versions = self._store.versions(self._WHOLE_INDEX)
        return self._WHOLE_INDEX, (
            f"{self._INDEX}/after-{compacted_versions[-1].number}"
            if compacted_versions
            else self._INDEX
        )

    def _write_index(self, table: str, entries: DataFrame, version_number: int) -> None:
        writer = derive_columns(
            entries.to(StructType.fromDDL(self._INDEX_SCHEMA)),
            _month_partition_column(),
        ).write.format("parquet")
        self._store.commit(
            table, writer.partitionBy(*_month_partition_column()), version_number
        )

    def _scan_lines(self, paths: list[str]) -> DataFrame:
        reader = self._store.spark.read.schema(self._PACK_SCHEMA).options(
            mode="FAILFAST", recursiveFileLookup=True
        )
        # Each document is stored as a single JSON string, so raise the parser's default 20 MB string limit.
        return _with_pack_path(reader.option("maxStringLen", 2**31 - 1).json(paths))

    def _scan_blocks(self, paths: list[str]) -> DataFrame:
        return _with_pack_path(
            self._store.spark.read.schema(self._BLOCK_SCHEMA).parquet(
                *paths, recursiveFileLookup=True
            )
        )


def _block_writer(documents: DataFrame, block_bytes: int) -> DataFrameWriter:
    """Build a Parquet writer with one row group per block. Each batch is shuffled as one row to keep it in one pack."""
    # A folder may contain any number of non-standard files, so give each its own grouping key.
    extra_file_key = F.when(
        ~F.col("file_name").isin(RESPONSE_FILE, METADATA_FILE, MANIFEST_FILE),
        F.col("file_path"),
    )
    batches = documents.groupBy(
        "ingested_at",
        *ECONOMY_KEYS,
        "folder",
        "delivery",
        "is_full_fetch",
        extra_file_key,
    ).agg(
        *alias_columns(
            files="sort_array(collect_list(struct(file_path, modified_at, file_text)))"
        )
    )
    sorted_batches = batches.hint("rebalance", "ingested_at").sortWithinPartitions(
        "ingested_at", *ECONOMY_KEYS, "folder"
    )
    exploded = sorted_batches.select(
        "ingested_at", *ECONOMY_KEYS, "delivery", "is_full_fetch", F.inline("files")
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 0,
        "parquet.block.size": block_bytes,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 32,
    }
    with_position = derive_columns(exploded, position=F.monotonically_increasing_id())
    return (
        with_position.write.format("parquet")
        .partitionBy("ingested_at")
        .options(**options)
    )


def _with_pack_path(documents: DataFrame) -> DataFrame:
    return derive_columns(
        documents, pack="substring_index(_metadata.file_path, '/', -3)"
    )


def _month_partition_column() -> dict[str, Column]:
    return {"ingested_month": truncate_to_month("ingested_at")}


def _with_folder_and_digest(files: DataFrame) -> DataFrame:
    """Add the parsed path columns and ``sha256``. A file with no parent folder uses its own path as ``folder``."""
    return derive_columns(
        add_path_columns(files),
        folder="coalesce(folder, file_path)",
        sha256=sha256_hex("file_text"),
    )

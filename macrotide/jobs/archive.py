"""Archive statistics batches, and overlay a store's archived and backfilled batches on the input tables.

Each run adds a version to the three tables under ``archive/`` containing only new or changed batches. The batch
index, which maps each batch to its version, is written last and so commits all three tables atomically.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.functions.digests import sum_hashes, row_hash
from macrotide.functions.text import read_date, read_number
from macrotide.operators.reshaping import union_all
from macrotide.operators.selection import JoinPrefilter
from macrotide.operators.versions import keep_first
from macrotide.plans import documents
from macrotide.plans.changes import to_ledger_entries
from macrotide.plans.documents import ARCHIVE_TABLES
from macrotide.plans.staging import filter_by_provider
from macrotide.quality.deliveries import FOLDER, audit_files
from macrotide.session import (
    with_default_compression,
    run_concurrently,
    create_empty_df,
    materialize,
)
from macrotide.sources.inputs import SCHEMAS, Inputs, InputOverlay
from macrotide.sources.raw_folder import (
    METADATA_FILE,
    RESPONSE_FILE,
    RawFolder,
    add_path_columns,
)
from macrotide.sources.store import TableStore
from macrotide.vocabulary import BATCH_KEYS, STATISTICS

_BATCHES_TABLE = "archive/batches"
_BATCHES_SCHEMA = """
    economy_id bigint, series_id string, ingested_at date, digest decimal(38), is_taken_in boolean,
    version int, is_current boolean"""
_BATCH_CONTENT_COLUMNS = (*BATCH_KEYS, "digest", "is_taken_in")


def archive_and_summarize(inputs: Inputs, store: TableStore) -> DataFrame:
    """Run ``archive_verified_batches`` and summarize the resulting archive.

    Returns:
        One row per stored batch, with its counts, its provenance and its change relative to the input tables:
        ``added``, ``replaced`` or ``kept``.
    """
    archive_verified_batches(inputs, store)
    archive_dfs = (read_archive(store, name) for name in ARCHIVE_TABLES)
    return _describe_batches(*archive_dfs, _read_archived_batches(store), inputs)


def archive_verified_batches(
    inputs: Inputs, store: TableStore, include_full_fetches: bool = True
) -> None:
    """Ingest the raw folder's verified statistics batches into the three tables under ``archive/``.

    A batch is verified if its response matches the digest and record count in its manifest. It then replaces all
    archived rows with the same batch key. Rejected folders are listed in ``reports/unarchived_folders``.
    An interrupted run archives either all batches or none, and a run that finds no changes writes nothing.

    Args:
        include_full_fetches: Also archive full-history fetches. They override the archive's batches either way.
    """
    raw_folder = RawFolder(store)
    entries_df = (
        None
        if include_full_fetches
        else raw_folder.current().filter("not is_full_fetch")
    )
    files_df = raw_folder.files(inputs.get("landed_files"), entries_df)
    validation_df = materialize(_validate_folders(files_df), "judged-folders")
    store.write_if_changed(
        "reports/unarchived_folders",
        validation_df.filter("reason is not null").select(*FOLDER, "reason"),
    )
    verified_df = JoinPrefilter(
        validation_df.filter("reason is null").select(*FOLDER), FOLDER
    ).of(add_path_columns(files_df))

    existing_df = _read_batches(store)
    input_tables = {name: inputs[name] for name in ARCHIVE_TABLES}
    candidate_dfs = (
        derive_columns(
            _compute_batch_digests(
                verified_df.select(*BATCH_KEYS, "file_name", "file_text")
            ),
            is_taken_in="true",
            precedence="1",
        ),
        derive_columns(
            _read_archived_batches(store).select(*_BATCH_CONTENT_COLUMNS),
            precedence="2",
        ),
        derive_columns(
            _compute_batch_digests(*input_tables.values()),
            is_taken_in="false",
            precedence="3",
        ),
    )
    desired_df = keep_first(union_all(candidate_dfs), BATCH_KEYS, ["precedence"])
    next_version = 1 + max(
        (
            v.number
            for name in ARCHIVE_TABLES
            for v in store.versions(f"archive/{name}")
        ),
        default=0,
    )
    joined_df = desired_df.join(
        existing_df.filter("is_current"), list(_BATCH_CONTENT_COLUMNS), "full"
    )
    index_df = derive_columns(
        joined_df,
        version=f"coalesce(version, {next_version})",
        is_current="precedence is not null",
    )
    index_df = materialize(index_df.drop("precedence"), "archived-batches")
    if (
        get_archive_version(store)
        and index_df.filter(f"version = {next_version} or not is_current").isEmpty()
    ):
        return

    input_filter = _build_batch_selection(
        index_df.filter("is_current"), f"version = {next_version} and not is_taken_in"
    )
    landed_filter = JoinPrefilter(
        index_df.filter(f"version = {next_version} and is_taken_in").select(
            *BATCH_KEYS
        ),
        BATCH_KEYS,
    )

    def write_partitions(name: str, version_dir: str) -> None:
        # Write each partition separately, since a partitioned write would first sort all records by this one flag.
        input_df = input_filter.of(input_tables[name].dropna(subset=list(BATCH_KEYS)))
        for partition_value, df in (
            ("false", input_df),
            ("true", documents.to_archive_rows(landed_filter.of(verified_df), name)),
        ):
            with_default_compression(store.spark, df.write).parquet(
                f"{version_dir}/is_taken_in={partition_value}"
            )

    write_tasks = (
        partial(
            store.commit,
            f"archive/{name}",
            partial(write_partitions, name),
            next_version,
        )
        for name in ARCHIVE_TABLES
    )
    run_concurrently(store.spark, *write_tasks)
    store.write(
        _BATCHES_TABLE,
        index_df.unionByName(existing_df.filter("not is_current")),
        number=next_version,
    )


def read_archive(
    store: TableStore, table: str, only_taken_in: bool = False
) -> DataFrame:
    """Read one of the store's ``ARCHIVE_TABLES``, optionally only the batches ingested from the raw folder."""
    batches_df = (
        _read_batches(store).filter("is_taken_in")
        if only_taken_in
        else _read_batches(store)
    )
    versions_df = batches_df.groupBy("version").agg(
        *alias_columns(in_use="any(is_current)", is_intact="every(is_current)")
    )
    is_intact_by_version = {
        row.version: row.is_intact for row in versions_df.filter("in_use").collect()
    }
    partitions = store.partitions(
        f"archive/{table}", ["true"] if only_taken_in else None
    )
    if not (
        paths := [
            partition.folder
            for partition in partitions
            if partition.number in is_intact_by_version
        ]
    ):
        return create_empty_df(store.spark, SCHEMAS[table])
    df = store.spark.read.schema(SCHEMAS[table]).parquet(
        *paths, recursiveFileLookup=True
    )
    if all(is_intact_by_version.values()):
        return df
    join_keys = [*BATCH_KEYS, "version"]
    exclude_superseded = JoinPrefilter(
        batches_df.filter("not is_current").select(*join_keys), join_keys, "left_anti"
    )
    version_expr = "int(regexp_extract(substring_index(_metadata.file_path, '/', -3), '^v([0-9]+)'))"
    return exclude_superseded.of(derive_columns(df, version=version_expr)).select(
        *df.columns
    )


def get_archive_version(store: TableStore) -> int:
    """Return the latest committed archive version, or 0 if there is none."""
    return max(
        (version.number for version in store.versions(_BATCHES_TABLE)), default=0
    )


def read_archive_ledger(store: TableStore) -> DataFrame:
    """Return the ledger entries for the batches archived from the raw folder."""
    entries_df = derive_columns(
        _read_archived_batches(store),
        source="explode(array('raw_observations', 'series_metadata'))",
    )
    return to_ledger_entries(entries_df, origin="'archived'")


def with_archived_batches(inputs: Inputs, store: TableStore) -> Inputs:
    """Overlay the store's archived batches on the inputs, preserving other batches added to the inputs since."""
    if not get_archive_version(store):
        return inputs
    get_exclusion_filter = cache(
        lambda: JoinPrefilter(
            _read_archived_batches(store).select(*BATCH_KEYS), BATCH_KEYS, "left_anti"
        )
    )
    read_archived = cache(partial(read_archive, store, only_taken_in=True))
    return InputOverlay(
        inputs,
        ARCHIVE_TABLES,
        lambda name, df: get_exclusion_filter().of(df).unionByName(read_archived(name)),
    )


def with_full_fetches(inputs: Inputs, load_files: Callable[[], DataFrame]) -> Inputs:
    """Overlay full fetches on the inputs, replacing each batch's records, manifest and, if fetched, metadata."""
    get_files = cache(lambda: add_path_columns(load_files()))

    @cache
    def get_exclusion_filter(file_name: str) -> JoinPrefilter:
        return JoinPrefilter(
            get_files().filter(F.col("file_name") == file_name).select(*BATCH_KEYS),
            BATCH_KEYS,
            "left_anti",
        )

    def replace_batches(name: str, df: DataFrame) -> DataFrame:
        exclude_refetched = get_exclusion_filter(
            METADATA_FILE if name == "series_metadata" else RESPONSE_FILE
        )
        return exclude_refetched.of(df).unionByName(
            documents.to_archive_rows(get_files(), name)
        )

    return InputOverlay(inputs, ARCHIVE_TABLES, replace_batches)


def _read_batches(store: TableStore) -> DataFrame:
    if not (versions := store.versions(_BATCHES_TABLE)):
        return create_empty_df(store.spark, _BATCHES_SCHEMA)
    return store.spark.read.schema(_BATCHES_SCHEMA).parquet(versions[-1].folder)


def _build_batch_selection(batches_df: DataFrame, condition: str) -> JoinPrefilter:
    """Build a filter for the batches matching ``condition``, as an anti join if the non-matching set is smaller.

    A first run selects nearly all batches.
    """
    counts = dict(batches_df.groupBy(F.expr(condition)).count().collect())
    n_selected = counts.get(True, 0)
    n_excluded = counts.get(False, 0)
    if n_selected <= n_excluded:
        return JoinPrefilter(
            batches_df.filter(condition).select(*BATCH_KEYS),
            BATCH_KEYS,
            count=n_selected,
        )
    return JoinPrefilter(
        batches_df.filter(f"not ({condition})").select(*BATCH_KEYS),
        BATCH_KEYS,
        "left_anti",
        count=n_excluded,
    )


def _read_archived_batches(store: TableStore) -> DataFrame:
    return _read_batches(store).filter("is_current and is_taken_in")


def _compute_batch_digests(*dfs: DataFrame) -> DataFrame:
    hashes_df = union_all(
        df.select(*BATCH_KEYS, *alias_columns(hash=row_hash(df.columns))) for df in dfs
    )
    return hashes_df.groupBy(*BATCH_KEYS).agg(*alias_columns(digest=sum_hashes("hash")))


def _validate_folders(files_df: DataFrame) -> DataFrame:
    """Return each folder with its batch key, if any, and a rejection ``reason`` that is null for valid folders."""
    batches_df = filter_by_provider(
        documents.filter_valid_documents(files_df, RESPONSE_FILE), STATISTICS
    ).select("folder", *BATCH_KEYS)
    folders_df = add_path_columns(files_df).select(*FOLDER).dropna().distinct()
    audited_df = folders_df.join(audit_files(files_df), list(FOLDER), "left").join(
        batches_df, list(FOLDER), "left"
    )
    reason = """case when status is null then 'no_response'
                     when status <> 'ok' then status
                     when series_id is null then 'not_a_statistics_batch' end"""
    return audited_df.select("folder", *BATCH_KEYS, *alias_columns(reason=reason))


def _describe_batches(
    records_df: DataFrame,
    metadata_df: DataFrame,
    manifests_df: DataFrame,
    ingested_df: DataFrame,
    inputs: Inputs,
) -> DataFrame:
    def select_with_keys(df: DataFrame, **columns: object) -> DataFrame:
        return df.select(*BATCH_KEYS, *alias_columns(columns))

    is_valid_value = F.isnotnull(read_date("obs_date")) & F.isnotnull(
        read_number("obs_value")
    )
    manifest_expr = "struct(endpoint, retrieved_at, sha256, request_params.observation_start as requested_from)"
    flags_df = select_with_keys(records_df, is_value=is_valid_value)
    for source_df in (
        select_with_keys(metadata_df, has_metadata="true"),
        select_with_keys(manifests_df),
        select_with_keys(ingested_df, is_taken_in="true"),
        *(select_with_keys(inputs[name], was_given="true") for name in ARCHIVE_TABLES),
    ):
        flags_df = flags_df.unionByName(source_df, allowMissingColumns=True)
    aggregations = alias_columns(
        change="if(count(is_taken_in) = 0, 'kept', if(count(was_given) = 0, 'added', 'replaced'))",
        n_records="count(is_value)",
        n_values="count_if(is_value)",
        has_metadata="count(has_metadata) > 0",
    )
    batches_df = flags_df.groupBy(*BATCH_KEYS).agg(*aggregations)
    return batches_df.join(
        select_with_keys(manifests_df, manifest=manifest_expr), list(BATCH_KEYS), "left"
    ).select(*batches_df.columns, "manifest.*")

"""Incrementally update a store's warehouse, committing one new snapshot that rewrites only data with changed inputs.

The current snapshot's ledger is diffed against the holdings' ledger. The diff determines which economies and tables
are recomputed, which series are restaged and which documents are read. The file index then identifies the files that
contain those economies. Unaffected rows in those files are copied to new files, and all other files are reused.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.jobs.build import (
    LOOKUP_TABLES,
    TABLE_SORT_KEYS,
    TEST_TABLES,
    WarehouseBuild,
    encodings,
)
from macrotide.jobs.holdings import Holdings
from macrotide.operators.selection import JoinPrefilter
from macrotide.plans.changes import DOCUMENT_SOURCE, diff_ledgers, mart_changes
from macrotide.plans.layout import Layout
from macrotide.plans.rules import RULE_FIELDS
from macrotide.plans.warehouse import (
    DATED_INPUTS,
    MARTS,
    MERGED_TABLES,
    SERIES_BY_TABLE,
    TABLE_SOURCES,
)
from macrotide.quality import suite
from macrotide.session import run_concurrently, materialize
from macrotide.settings import SignalSettings, Timeline
from macrotide.sources.buckets import BucketSpec, max_bucket_count
from macrotide.sources.file_index import (
    FILE_KEY,
    file_sizes_by_table,
    index_files,
    exclude_files,
)
from macrotide.sources.inputs import LazyTables, InputOverlay
from macrotide.sources.raw_folder import add_path_columns
from macrotide.sources.snapshots import (
    FILE_INDEX,
    LEDGER,
    BuildRecord,
    Snapshot,
    StoredTable,
)
from macrotide.sources.store import SNAPSHOT_FILES
from macrotide.vocabulary import ECONOMY_KEYS, OBSERVATION_KEYS, SERIES_KEYS

CHANGE_LOG_TABLE = "mart_changes"

_FACT_TEST_FAILURES_TABLE = "test_failures/observation_facts"
# Dependencies of each per-economy table. Rules and settings are omitted because changing them forces a full rebuild.
_TABLE_DEPENDENCIES = {
    **TABLE_SOURCES,
    **{f"test_failures/{table}": TABLE_SOURCES[table] for table in MARTS},
    "test_failures/observations": TABLE_SOURCES["stage_observations"],
    _FACT_TEST_FAILURES_TABLE: ("raw_observations", "series_entries", "run_date"),
}
INDEXED_TABLES = tuple(_TABLE_DEPENDENCIES)
# The plans for these tables already cluster each economy into a few partitions.
_CLUSTERED_TABLES = (
    "stage_observations",
    "stage_prices",
    "derived_series",
    "all_observations",
    "monitor_caps",
    "stance_episodes",
)
# Also clustered by economy, and stored with one bucket per partition so downstream tables and tests avoid a shuffle.
_MONTHLY_TABLES = ("monthly_panel", "regime", "indicator_monitor")
_FACTS_PER_BUCKET = 250_000
# Each bucket is sorted in one task. To stay below this size and avoid spilling, buckets may outnumber shuffle partitions.
_MOST_FACTS_PER_BUCKET = 2_000_000
# Buckets mix economies, so each is split into this many files by economy hash. A large economy lands in only one of them.
_FILES_PER_BUCKET = 4

_log = logging.getLogger(__name__)


def update_warehouse(
    holdings: Holdings,
    run_date: date | None,
    settings: SignalSettings | None = None,
    timeline: Timeline | None = None,
    *,
    reuse_view: bool = False,
    from_scratch: bool = False,
) -> Snapshot:
    """Commit a snapshot with all tables and test results, equivalent to a full rebuild from the holdings.

    Nothing is written if the current snapshot is up to date. An interrupted run leaves the current snapshot active.
    Omitted settings keep their stored values.

    Args:
        reuse_view: Assume the supplied ``raw_observations`` are unchanged since the last build. They are then read
            only if a series must be restaged.
        from_scratch: Rebuild everything without reading files from earlier builds. This repairs a corrupt snapshot.
    """
    record = holdings.record(settings, timeline, run_date)
    return (
        _prepare_full_rebuild(holdings, record)
        if from_scratch
        else prepare_update(holdings, record, reuse_view)
    )()


def prepare_update(
    holdings: Holdings,
    record: BuildRecord,
    reuse_view: bool = False,
    change_log_date: date | None = None,
) -> Callable[[], Snapshot]:
    """Run ``update_warehouse`` up to the commit, and return a callable that commits the snapshot.

    Args:
        change_log_date: Append mart rows that differ from the current snapshot to ``mart_changes`` with this date.
    """
    base = holdings.snapshot
    if not (base and base.is_whole):
        return _prepare_full_rebuild(holdings, record)

    can_reuse_ledger = reuse_view and base.record.as_of is None
    ledger = materialize(
        holdings.ledger(base[LEDGER] if can_reuse_ledger else None), "ledger"
    )
    changes = ChangeSet(base, ledger, record.run_date)
    has_same_config = (base.record.settings, base.record.timeline) == (
        record.settings,
        record.timeline,
    )
    if not has_same_config or "rule_entries" in changes.sources:
        tables = _WarehouseUpdate(holdings, record, ledger, None).write(change_log_date)
    else:
        tables = (
            _WarehouseUpdate(holdings, record, ledger, changes).write(change_log_date)
            if changes.sources
            else base.tables
        )
    return partial(_commit_snapshot, holdings, record, tables)


def _prepare_full_rebuild(
    holdings: Holdings, record: BuildRecord
) -> Callable[[], Snapshot]:
    ledger = materialize(holdings.ledger(), "ledger")
    return partial(
        _commit_snapshot,
        holdings,
        record,
        _WarehouseUpdate(holdings, record, ledger, None).write(None),
    )


def _commit_snapshot(
    holdings: Holdings, record: BuildRecord, tables: Mapping[str, StoredTable]
) -> Snapshot:
    snapshot = holdings.snapshot
    if not snapshot or (snapshot.record, snapshot.tables) != (record, tables):
        snapshot = holdings.store.commit_snapshot(snapshot, record, tables)
    for test, table, n_rows in sorted(
        read_test_failures(snapshot)
        .groupBy("test_name", "table_name")
        .count()
        .collect()
    ):
        _log.warning(
            "data test %s failed on %s: %d offending rows", test, table, n_rows
        )
    return snapshot


def build_tables(
    holdings: Holdings, tables: Collection[str], settings: SignalSettings | None = None
) -> Snapshot:
    """Commit a snapshot containing the given tables. A snapshot is a single build, so existing tables are refreshed too."""
    base = holdings.snapshot
    if base and base.is_whole:
        return update_warehouse(holdings, None, settings)
    record = holdings.record(settings, None, None)
    return holdings.store.commit_snapshot(
        base, record, _write_full_tables(holdings, {*tables, *(base or ())}, record)
    )


def ensure_tables(holdings: Holdings, tables: Collection[str]) -> Snapshot:
    """Return the current snapshot, or a new one if tables are missing. Rule tables depend on no batch and need no rebuild."""
    base = holdings.snapshot
    missing_tables = {*tables} - {*(base or ())}
    if not base or missing_tables - {*RULE_FIELDS}:
        return build_tables(holdings, missing_tables)
    if missing_tables:
        added_tables = _write_full_tables(holdings, missing_tables, base.record)
        return holdings.store.commit_snapshot(
            base, base.record, base.tables | added_tables
        )
    return base


def _write_full_tables(
    holdings: Holdings, tables: Collection[str], record: BuildRecord
) -> dict[str, StoredTable]:
    store = holdings.store
    inputs = holdings.tables()
    layout = None
    if "observations" in tables or "stage_observations" in tables:
        layout = Layout(
            inputs["raw_observations"]
            .select(*SERIES_KEYS)
            .union(inputs["price_bars"].select(*SERIES_KEYS))
        )
    build = WarehouseBuild(
        inputs,
        store,
        record.settings,
        record.timeline,
        tables=tables,
        files=holdings.files(),
        layout=layout,
    )
    build.run()
    files_by_table = {
        name: store.files_in(store.current(name).folder) for name in tables
    }
    return {
        name: StoredTable(build.warehouse.table(name).schema, files)
        for name, files in files_by_table.items()
    }


def read_test_failures(snapshot: Snapshot) -> DataFrame:
    """Read the failing rows of all data tests from a complete snapshot."""
    return snapshot.read(
        _FACT_TEST_FAILURES_TABLE,
        [path for name in TEST_TABLES for path in snapshot.tables[name].files],
    )


def read_test_results(snapshot: Snapshot) -> DataFrame:
    """Return each economy's result for each blocking test, as recorded in a complete snapshot."""
    has_values = "source <> 'series_metadata' and ingested_at is not null"
    known_series_df = snapshot[LEDGER].filter(
        f"source = 'series_entries' or {has_values}"
    )
    return suite.summarise_test_results(
        known_series_df.select(*ECONOMY_KEYS).distinct(), read_test_failures(snapshot)
    )


def get_file_sort_columns(df: DataFrame) -> list[str]:
    """Return the sort columns within a file. Sorting by series first lets readers skip the pages of other series."""
    return [
        key
        for key in ("series_id", *ECONOMY_KEYS, "observation_date")
        if key in df.columns
    ]


class ChangeSet:
    """The differences in ledger and run date relative to a base snapshot.

    Attributes:
        sources: The changed input tables, plus ``run_date`` if the date change alone affects a test result.
    """

    def __init__(self, base: Snapshot, ledger: DataFrame, run_date: date):
        diff_df = diff_ledgers(base[LEDGER], ledger)
        if run_date != base.record.run_date:
            retest_df = derive_columns(
                _find_economies_affected_by_run_date(base, run_date).distinct(),
                source="'run_date'",
            )
            diff_df = diff_df.unionByName(retest_df, allowMissingColumns=True)
        self._lines = materialize(diff_df, "changes")
        key_ranges = {
            key: f"struct(min(if(restaged, {key}, null)), max(if(restaged, {key}, null)))"
            for key in SERIES_KEYS
        }
        watched_id = F.when(
            F.col("series_id").isin(
                sorted(frozenset().union(*SERIES_BY_TABLE.values()))
            ),
            F.col("series_id"),
        )
        aggregates = alias_columns(
            key_ranges,
            n_lines="count(*)",
            restages="any(restaged)",
            watched=F.collect_set(watched_id),
        )
        source_stats = self._lines.groupBy("source").agg(*aggregates).collect()
        self.sources = {row.source for row in source_stats}
        self._restaging = {row.source: row for row in source_stats if row.restages}
        self._n_lines = sum(row.n_lines for row in source_stats)
        self._selection = cache(self._select)
        self._watched = {
            series_id
            for row in source_stats
            if row.source == "raw_observations"
            for series_id in row.watched
        }

    def reaches(self, table: str) -> bool:
        """Return whether a table in ``INDEXED_TABLES`` depends on any changed input, checked at series level."""
        changed_sources = self.sources.intersection(_TABLE_DEPENDENCIES[table])
        series_ids = SERIES_BY_TABLE.get(table.removeprefix("test_failures/"))
        return bool(
            changed_sources - {"raw_observations"}
            if series_ids and series_ids.isdisjoint(self._watched)
            else changed_sources
        )

    def economies(self, how: str = "left_semi") -> JoinPrefilter:
        """Return a filter on the changed economies."""
        return self._selection("true", ECONOMY_KEYS, how)

    def documents(self) -> JoinPrefilter:
        """Return a filter on the documents that are new or belong to a restaged series."""
        return self._selection(
            "is_present and file_path is not null", (*ECONOMY_KEYS, "file_path")
        )

    def to_restage(self, source: str, df: DataFrame) -> DataFrame:
        """Filter an input table to the rows that need restaging. Their key range is pushed down to the scan."""
        if source not in self._restaging:
            return df.limit(0)
        for key in SERIES_KEYS:
            df = df.filter(F.col(key).between(*self._restaging[source][key]))
        return self._restaged(source, "left_semi").of(df)

    def still_valid(self, table: str, df: DataFrame) -> DataFrame:
        """Filter the stored rows of a table in ``MERGED_TABLES`` to the series that are not being restaged."""
        if self._restaging.keys().isdisjoint(TABLE_SOURCES[table]):
            return df
        if "series_id" in df.columns:
            return self._restaged(*TABLE_SOURCES[table], "left_anti").of(df)
        not_restaged = self._selection(
            "restaged", ("source", *SERIES_KEYS), "left_anti"
        )
        return not_restaged.of(
            derive_columns(add_path_columns(df), source=DOCUMENT_SOURCE)
        ).select(*df.columns)

    def _restaged(self, source: str, how: str) -> JoinPrefilter:
        return self._selection(f"restaged and source = '{source}'", SERIES_KEYS, how)

    def _select(
        self, condition: str, keys: tuple[str, ...], how: str = "left_semi"
    ) -> JoinPrefilter:
        return JoinPrefilter(
            self._lines.filter(condition).select(*keys).distinct(),
            keys,
            how,
            count=self._n_lines,
        )


def _find_economies_affected_by_run_date(base: Snapshot, run_date: date) -> DataFrame:
    """Return economies with observations that are future-dated for only one of the previous and new run dates."""
    if run_date > base.record.run_date:
        return (
            base[_FACT_TEST_FAILURES_TABLE]
            .filter(f"test_name = 'no_future' and item_date <= date '{run_date}'")
            .select(*ECONOMY_KEYS)
        )
    return (
        base["observation_facts"]
        .filter(F.col("observation_date") > run_date)
        .select(*ECONOMY_KEYS)
    )


class _WarehouseUpdate(WarehouseBuild):
    """Build the data files for a new snapshot, covering the changed economies or, without a change set, all of them."""

    def __init__(
        self,
        holdings: Holdings,
        record: BuildRecord,
        ledger: DataFrame,
        changes: ChangeSet | None,
    ):
        self._base = holdings.snapshot
        self._record = record
        self._ledger = ledger
        self._changes = changes
        self._number = self._base.number + 1 if self._base else 1
        self._stale = [
            name for name in INDEXED_TABLES if not changes or changes.reaches(name)
        ]
        self._written: list[tuple[str, StructType, str]] = []
        # Per table, maps each file containing a changed economy to whether it also contains unchanged economies.
        self._touched = self._find_touched() if changes else {}

        tables = {name for name in self._stale if name not in TEST_TABLES}
        document_filter = changes and changes.documents()
        inputs = holdings.tables(document_filter)
        files = holdings.files(document_filter)
        if changes:
            inputs = InputOverlay(inputs, DATED_INPUTS, changes.to_restage)
            inputs = InputOverlay(
                inputs,
                ["series_entries"],
                lambda _, entries: changes.economies().of(entries),
            )
            reused_tables = LazyTables(
                {*TABLE_SOURCES, *RULE_FIELDS} - tables, cache(self._before)
            )
            retained_rows = LazyTables(
                MERGED_TABLES,
                lambda name: changes.still_valid(name, self._before(name)),
            )
        else:
            tables = {*tables, *LOOKUP_TABLES}
            reused_tables = {}
            retained_rows = {}
        layout = Layout(changes.economies().of(ledger) if changes else ledger)
        build_kwargs = {
            "tables": tables,
            "files": files,
            "given": reused_tables,
            "earlier": retained_rows,
            "layout": layout,
        }
        super().__init__(
            inputs, holdings.store, record.settings, record.timeline, **build_kwargs
        )

    def write(self, change_log_date: date | None) -> dict[str, StoredTable]:
        """Write all pending outputs and return the schema and files of every table."""
        indexed_files, *_ = run_concurrently(
            self.store.spark,
            self._write_and_index,
            partial(self._save, LEDGER, self._ledger),
            *([partial(self._log_changes, change_log_date)] if change_log_date else []),
        )
        tables = dict(self._base.tables) if self._base and self._base.is_whole else {}
        for name, schema, folder in self._written:
            files = (
                indexed_files.get(name, {})
                if name in INDEXED_TABLES
                else self.store.files_in(folder)
            )
            existing_log_files = (
                tables[name].files
                if name == CHANGE_LOG_TABLE and name in tables
                else {}
            )
            tables[name] = StoredTable(schema, {**existing_log_files, **files})
        return tables

    def _write_and_index(self) -> dict[str, dict[str, int]]:
        tests = [
            name for name in TEST_TABLES if name in self._stale or not self._changes
        ]
        run_concurrently(
            self.store.spark,
            self.run,
            *(partial(self.test, name, self._record.run_date) for name in tests),
            *(partial(self._carry_over, name) for name in self._stale),
        )
        return file_sizes_by_table(self._save(FILE_INDEX, self._index()))

    def _find_touched(self) -> dict[str, dict[str, bool]]:
        index_df = derive_columns(
            self._base[FILE_INDEX],
            n_economies=F.count("*").over(Window.partitionBy(*FILE_KEY)),
        )
        files_df = (
            self._changes.economies()
            .of(index_df)
            .groupBy(*FILE_KEY)
            .agg(F.expr("count(*) < max(n_economies)"))
        )
        touched_files = {name: {} for name in INDEXED_TABLES}
        for table, file, is_shared in files_df.collect():
            touched_files[table][file] = is_shared
        return touched_files

    def _before(self, name: str) -> DataFrame:
        """Read the current snapshot's rows for the economies being recomputed."""
        if name not in self._touched:
            return self._base[name]
        df = self._base.read(name, self._touched[name])
        return (
            self._changes.economies().of(df)
            if any(self._touched[name].values())
            else df
        )

    def _carry_over(self, name: str) -> None:
        """Copy the rows of unchanged economies out of the files being replaced. No shuffle is needed."""
        if shared_files := [
            file for file, is_shared in self._touched.get(name, {}).items() if is_shared
        ]:
            self._save(
                name,
                self._changes.economies("left_anti").of(
                    self._base.read(name, shared_files)
                ),
            )

    def _log_changes(self, day: date) -> None:
        if rebuilt_marts := [name for name in MARTS if name in self._stale]:
            changes_df = mart_changes(
                LazyTables(rebuilt_marts, self._before),
                LazyTables(rebuilt_marts, self.warehouse.table),
            )
            self._save(
                CHANGE_LOG_TABLE,
                changes_df.select(*alias_columns(delivered_on=F.lit(day)), "*"),
            )

    def _index(self) -> DataFrame:
        def read_new_files(table: str) -> DataFrame:
            _, schemas, folders = zip(
                *(write for write in self._written if write[0] == table), strict=True
            )
            return self.store.spark.read.schema(schemas[0]).parquet(
                *folders, recursiveFileLookup=True
            )

        index_df = index_files(
            {name: read_new_files(name) for name in self._stale}, SNAPSHOT_FILES, MARTS
        )
        if not self._changes:
            return index_df
        replaced_files = [file for name in self._stale for file in self._touched[name]]
        return index_df.unionByName(
            exclude_files(self._base[FILE_INDEX], replaced_files)
        )

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table with each economy clustered into a few files. Rebalancing still splits a skewed economy."""
        if name == "observation_facts":
            return self._save_facts(df)
        if name in _MONTHLY_TABLES:
            return self._save_monthly(name, df)
        if name in TABLE_SOURCES and name not in _CLUSTERED_TABLES:
            df = df.hint("rebalance", *ECONOMY_KEYS).sortWithinPartitions(
                *get_file_sort_columns(df)
            )
        return super()._write(
            name,
            (
                df.sortWithinPartitions(*TABLE_SORT_KEYS[name])
                if name in TABLE_SORT_KEYS
                else df
            ),
        )

    def _save_facts(self, facts: DataFrame) -> DataFrame:
        """Write the facts bucketed by series so their data tests avoid a shuffle."""
        spark = self.store.spark
        n_rows = self.metrics("all_observations").get("n_rows")
        max_buckets = max_bucket_count(
            spark, needed=(n_rows or 0) // _MOST_FACTS_PER_BUCKET + 1
        )
        n_buckets = (
            max_buckets
            if n_rows is None
            else min(n_rows // _FACTS_PER_BUCKET + 1, max_buckets)
        )
        buckets = BucketSpec(SERIES_KEYS, OBSERVATION_KEYS, n_buckets)
        bucketed_df = derive_columns(
            buckets.arrange(facts),
            part=f"pmod(xxhash64(economy_id), {_FILES_PER_BUCKET})",
        )
        folder = self._add_version(
            "observation_facts",
            facts.schema,
            bucketed_df.write.partitionBy("part"),
            buckets,
        )
        return buckets.open(spark, self.store.address(folder), facts.schema)

    def _save_monthly(self, name: str, df: DataFrame) -> DataFrame:
        buckets = BucketSpec(
            ECONOMY_KEYS, (*ECONOMY_KEYS, "month"), self.warehouse.layout.economy_tasks
        )
        folder = self._add_version(
            name, df.schema, self._observed(name, df).write, buckets
        )
        return buckets.open(self.store.spark, self.store.address(folder), df.schema)

    def _save(self, name: str, df: DataFrame) -> DataFrame:
        folder = self._add_version(name, df.schema, df.write, None)
        return self.store.spark.read.schema(df.schema).parquet(folder)

    def _add_version(
        self,
        name: str,
        schema: StructType,
        writer: DataFrameWriter,
        buckets: BucketSpec | None,
    ) -> str:
        writer = writer.options(**encodings(schema.names))
        version = self.store.commit(
            f"{SNAPSHOT_FILES}/{name}", writer.format("parquet"), self._number, buckets
        )
        self._written.append((name, schema, version.folder))
        return version.folder

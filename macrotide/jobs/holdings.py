"""The unified view of a store's source data, used by every build, check and study.

The input tables are the base layer. Archived batches and full-history fetches override matching input batches. All
other documents in the raw folder are merged into the current values, as are the ``landed_files`` that the store has
ingested so far.
"""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns
from macrotide.jobs import archive
from macrotide.operators.reshaping import union_all
from macrotide.operators.selection import JoinPrefilter
from macrotide.plans.changes import document_ledger, build_table_ledger
from macrotide.plans.warehouse import (
    BUILD_INPUTS,
    DATED_INPUTS,
    STAGING_TABLES,
    Warehouse,
    create_warehouse,
)
from macrotide.session import materialize
from macrotide.settings import (
    DEFAULT_SIGNALS,
    DEFAULT_TIMELINE,
    SignalSettings,
    Timeline,
)
from macrotide.sources.inputs import Inputs, InputOverlay
from macrotide.sources.raw_folder import FILE_COLUMNS, RawFolder, build_index_entries
from macrotide.sources.snapshots import BuildRecord
from macrotide.sources.store import TableStore


class Holdings:
    """A point-in-time view of the batches in the inputs and a store.

    Args:
        landed_through: Include the ``landed_files`` that arrived on or before this date. Files that the store has
            already ingested remain included.
        as_of: Exclude all batches ingested after this date.
        admit: Filters a DataFrame of documents with path columns down to those that may be used.

    Attributes:
        snapshot: The store's current snapshot, if it has one.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: TableStore,
        *,
        landed_through: date | None = None,
        as_of: date | None = None,
        admit: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.inputs = inputs
        self.store = store
        self.snapshot = store.snapshot()
        stored_watermark = self.snapshot and self.snapshot.record.landed_through
        self.landed_through = max(
            filter(None, (landed_through, stored_watermark)), default=None
        )
        self._as_of = as_of
        self._admit = admit
        self._folder = RawFolder(store)
        self._delivery = self._folder.last_delivery()
        self._state = (
            f"delivery {self._delivery}, archive {archive.get_archive_version(store)}"
        )

    @classmethod
    def with_all_landed(cls, inputs: Inputs, store: TableStore) -> "Holdings":
        """Create holdings that include all ``landed_files``, if the inputs have that table."""
        return cls(
            inputs, store, landed_through=max(list_arrival_dates(inputs), default=None)
        )

    def record(
        self,
        settings: SignalSettings | None,
        timeline: Timeline | None,
        run_date: date | None,
    ) -> BuildRecord:
        """Create the build record for these holdings. ``None`` arguments default to the current snapshot's values."""
        if self.snapshot:
            previous_record = self.snapshot.record
            settings = settings or previous_record.settings
            timeline = timeline or previous_record.timeline
            run_date = run_date or previous_record.run_date
        configuration = (settings or DEFAULT_SIGNALS, timeline or DEFAULT_TIMELINE)
        return BuildRecord(
            *configuration, run_date, self._as_of, self.landed_through, self._state
        )

    def warehouse(self, settings: SignalSettings | None = None) -> Warehouse:
        """Return a warehouse for reading that reuses the snapshot's tables, unless the store has newer batches.

        If ``settings`` differ from the snapshot's, only staging tables are reused. All other tables are lazy plans.
        """
        record = self.record(settings, None, None)
        reusable_tables = {}
        if self.snapshot and self.snapshot.record.store_state == self._state:
            staging_tables = {
                name: self.snapshot[name]
                for name in STAGING_TABLES
                if name in self.snapshot
            }
            reusable_tables = (
                self.snapshot
                if record.settings == self.snapshot.record.settings
                else staging_tables
            )
        return create_warehouse(
            self.tables(),
            self.files(),
            record.settings,
            record.timeline,
            given=reusable_tables,
        )

    def tables(
        self, document_filter: JoinPrefilter | None = None, *, backfilled: bool = True
    ) -> Inputs:
        """Return the inputs overlaid with archived batches and the full fetches that pass ``document_filter``."""
        tables = archive.with_archived_batches(self.inputs, self.store)
        if backfilled and self._has_full_fetches:
            entries_df = self._entries.filter("is_full_fetch")
            tables = archive.with_full_fetches(
                tables,
                lambda: self._folder.files(
                    entries=_filter_documents(entries_df, document_filter)
                ),
            )
        dated_tables = (*DATED_INPUTS, "batch_manifests")
        return (
            InputOverlay(tables, dated_tables, lambda _, df: self._in_time(df))
            if self._as_of
            else tables
        )

    def files(
        self, document_filter: JoinPrefilter | None = None
    ) -> Callable[[], DataFrame] | None:
        """Return a loader for the documents to merge, optionally filtered, or None if there are no documents."""

        def load_files() -> DataFrame:
            dfs = (
                [_filter_documents(self._landed, document_filter)]
                if self._landed
                else []
            )
            if self._delivery:
                dfs.append(
                    self._folder.files(
                        entries=_filter_documents(
                            self._entries.filter("not is_full_fetch"), document_filter
                        )
                    )
                )
            return union_all(df.select(*FILE_COLUMNS) for df in dfs)

        return load_files if self._delivery or self._landed else None

    def ledger(self, trusted_ledger: DataFrame | None = None) -> DataFrame:
        """Return a ledger entry for each batch. Scans the input tables but does not read any pack files.

        If an earlier ``trusted_ledger`` is passed, its entries for the ``raw_observations`` input are reused instead
        of scanning that table.
        """
        tables_to_scan = [
            name
            for name in BUILD_INPUTS
            if not (trusted_ledger and name == "raw_observations")
        ]
        ledger_dfs = [
            build_table_ledger(name, self.inputs[name]) for name in tables_to_scan
        ]
        if trusted_ledger:
            ledger_dfs.append(
                trusted_ledger.filter(
                    "origin = 'given' and source = 'raw_observations'"
                )
            )
        if archive.get_archive_version(self.store):
            ledger_dfs.append(archive.read_archive_ledger(self.store))
        document_dfs = [self._entries if self._delivery else None, self._landed]
        return self._in_time(
            union_all([*ledger_dfs, *map(document_ledger, filter(None, document_dfs))])
        )

    @cached_property
    def _entries(self) -> DataFrame:
        entries_df = derive_columns(
            self._folder.current(), file_name="substring_index(file_path, '/', -1)"
        )
        return materialize(self._admit(self._in_time(entries_df)), "raw-entries")

    @cached_property
    def _has_full_fetches(self) -> bool:
        return (
            bool(self._delivery) and not self._entries.filter("is_full_fetch").isEmpty()
        )

    @cached_property
    def _landed(self) -> DataFrame | None:
        if self.landed_through is None or "landed_files" not in self.inputs:
            return None
        landed_df = self.inputs["landed_files"].filter(
            F.to_date("modified_at") <= self.landed_through
        )
        return self._admit(
            self._in_time(
                build_index_entries(
                    self._folder.not_held(landed_df), 0, is_full_fetch=False
                )
            )
        )

    def _in_time(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(f"(ingested_at > date '{self._as_of}') is not true")
            if self._as_of
            else df
        )


def list_arrival_dates(inputs: Inputs) -> list[date]:
    """Return the distinct arrival dates of ``landed_files``, oldest first. Collects at most one row per day."""
    if "landed_files" not in inputs:
        return []
    return sorted(
        day
        for (day,) in inputs["landed_files"]
        .select(F.to_date("modified_at"))
        .distinct()
        .collect()
    )


def _filter_documents(
    documents_df: DataFrame, document_filter: JoinPrefilter | None
) -> DataFrame:
    return document_filter.of(documents_df) if document_filter else documents_df

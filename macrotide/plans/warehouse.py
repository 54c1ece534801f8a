"""How the warehouse's tables follow from one another."""

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping
from functools import wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from macrotide.functions.columns import derive_columns
from macrotide.operators.reshaping import union_all
from macrotide.plans import (
    catalog,
    curves,
    derived,
    documents,
    episodes,
    facts,
    levels,
    metadata,
    monitor,
    panel,
    rules,
    signals,
    staging,
    vintages,
)
from macrotide.plans.layout import Layout
from macrotide.session import create_empty_df
from macrotide.settings import (
    DEFAULT_SIGNALS,
    DEFAULT_TIMELINE,
    SignalSettings,
    Timeline,
)
from macrotide.sources.inputs import Inputs, InputOverlay
from macrotide.sources.raw_folder import add_path_columns
from macrotide.vocabulary import BATCH_KEYS, ECONOMY_KEYS, EQUITIES, STATISTICS

STAGING_TABLES = ("stage_observations", "stage_prices", "stage_metadata")
INTERMEDIATE_TABLES = ("derived_series", "all_observations", "monthly_panel")
MARTS = (
    "series_dimension",
    "observation_facts",
    "regime",
    "yield_curve",
    "indicator_monitor",
    "monitor_caps",
    "stance_episodes",
)
TABLES = (*STAGING_TABLES, *INTERMEDIATE_TABLES, *MARTS)
QUARANTINE_TABLES = ("quarantined_records", "quarantined_metadata")
# The tables that take rows straight from the batches. All others follow from these and from the configuration.
MERGED_TABLES = (
    "stage_observations",
    "stage_prices",
    "metadata_documents",
    "quarantined_records",
    "quarantined_responses",
)

DATED_INPUTS = ("raw_observations", "price_bars", "series_metadata")
BUILD_INPUTS = (*DATED_INPUTS, "series_entries", "rule_entries")
# The inputs of its own that an economy's rows of each table come from.
TABLE_SOURCES = {
    **dict.fromkeys(
        ("stage_observations", "quarantined_records", "derived_series"),
        ("raw_observations",),
    ),
    **dict.fromkeys(
        ("all_observations", "observation_facts", "yield_curve"), ("raw_observations",)
    ),
    **dict.fromkeys(
        ("metadata_documents", "quarantined_metadata", "stage_metadata"),
        ("series_metadata",),
    ),
    **dict.fromkeys(
        ("quarantined_responses", "monthly_panel", "regime"),
        ("raw_observations", "price_bars"),
    ),
    **dict.fromkeys(
        ("indicator_monitor", "monitor_caps", "stance_episodes"),
        ("raw_observations", "price_bars"),
    ),
    "stage_prices": ("price_bars",),
    "series_catalog": ("series_entries",),
    "series_dimension": ("series_entries", "series_metadata"),
}
# The tables that read only a few statistics series, and those series.
SERIES_BY_TABLE = {
    "derived_series": frozenset().union(*derived.LIQUIDITY_FORMULAS.values()),
    "yield_curve": frozenset(tenor.series_id for tenor in curves.TENORS.values()),
    **dict.fromkeys(
        (
            "monthly_panel",
            "regime",
            "indicator_monitor",
            "monitor_caps",
            "stance_episodes",
        ),
        frozenset(levels.required_statistics_series()),
    ),
}


def _table(define: Callable[["Warehouse"], DataFrame]) -> property:
    """Make a method the definition of the table of its name."""

    @wraps(define)
    def resolve(warehouse: "Warehouse") -> DataFrame:
        return warehouse.resolve(define.__name__, lambda: define(warehouse))

    return property(resolve)


class Warehouse:
    """All tables of all economies, as attributes.

    By default a table is only a lazy plan over the inputs, so Spark reads just the series and
    columns that a result needs. A table named in ``stored`` is handed to ``write`` when it is
    first used, and everything downstream reads what that returns. A table in ``given`` is taken as it
    is. Tables may be asked for from several threads; each is resolved once. With a ``layout``, the large
    tables come out of their plans with each economy in few tasks.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: SignalSettings = DEFAULT_SIGNALS,
        timeline: Timeline = DEFAULT_TIMELINE,
        *,
        write: Callable[[str, DataFrame], DataFrame] | None = None,
        stored: Collection[str] = (),
        given: Mapping[str, DataFrame] | None = None,
        layout: Layout | None = None,
    ):
        if stored and write is None:
            raise ValueError("storing tables needs a way to write them")
        self.inputs = inputs
        self.settings = settings
        self.timeline = timeline
        self.layout = layout
        self._write = write
        self._stored = frozenset(stored)
        self._tables = ChainMap({}, given or {})
        self._failures: dict[str, Exception] = {}
        self._locks: dict[str, Lock] = {}

    def table(self, name: str) -> DataFrame:
        """The table of that name."""
        return (
            self.rule_table(name) if name in rules.RULE_FIELDS else getattr(self, name)
        )

    def resolve(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        """The table of that name, which is defined, and stored if so wanted, on first use.

        A failure is remembered, so that the tables downstream do not each repeat the failed write.
        """
        with self._locks.setdefault(name, Lock()):
            if name in self._failures:
                raise self._failures[name]
            if name not in self._tables:
                try:
                    self._tables[name] = self._keep(name, define())
                except Exception as failure:
                    self._failures[name] = failure
                    raise
            return self._tables[name]

    def _keep(self, name: str, rows: DataFrame) -> DataFrame:
        return self._write(name, rows) if name in self._stored else rows

    def rule_table(self, name: str) -> DataFrame:
        """One of the shared label and threshold tables."""
        return self.resolve(
            name, lambda: rules.rule_table(self.inputs["rule_entries"], name)
        )

    def monthly_levels(
        self, wanted: Mapping[str, levels.Level] = levels.LEVELS
    ) -> DataFrame:
        """The wanted series on each economy's monthly calendar."""
        tasks = self.layout and self.layout.economy_tasks
        return levels.monthly_levels(
            self.observations, self.stage_prices, wanted, self.timeline, tasks
        )

    def reading_only(self, *names: str) -> "Warehouse":
        """A lazy warehouse whose panel reads only the named levels, for results that depend on no others.

        Spark prunes the columns that a result does not use, but it cannot prune the series behind them.
        """
        if "regime" in self._tables:
            return self
        unread = {name: "double(null)" for name in levels.LEVELS if name not in names}
        partial = derive_columns(self.monthly_levels(levels.get_levels(*names)), unread)
        given = {"monthly_panel": panel.monthly_panel(partial, self.settings)}
        return Warehouse(self.inputs, self.settings, self.timeline, given=given)

    @_table
    def economies(self) -> DataFrame:
        """Every economy that has records, prices or a configuration."""
        sources = ("raw_observations", "price_bars", "series_entries")
        return union_all(
            self.inputs[name].select(*ECONOMY_KEYS) for name in sources
        ).distinct()

    @_table
    def records(self) -> DataFrame:
        """All archived statistics records that have a readable date, typed."""
        return staging.parse_records(self.inputs["raw_observations"])

    @_table
    def fetched_values(self) -> DataFrame:
        """The winning record of each date in each fetch. Counts the archive at once, which parses none of it."""
        return vintages.fetched_values(
            self.records, self.inputs["raw_observations"].count()
        )

    @_table
    def quarantined_records(self) -> DataFrame:
        """The archived records without a readable date, unchanged."""
        return staging.find_undated_records(self.inputs["raw_observations"])

    @_table
    def stage_observations(self) -> DataFrame:
        """The current record of each series and date."""
        return staging.current_observations(self.records, self.layout)

    @_table
    def observations(self) -> DataFrame:
        """The current value of each series and date: all that later tables need of the staging."""
        if "stage_observations" in self._stored or "stage_observations" in self._tables:
            return self.stage_observations.select(*staging.VALUE_COLUMNS)
        return staging.current_values(self.records, self.layout)

    @_table
    def stage_prices(self) -> DataFrame:
        """The current close of each index and exchange date."""
        return staging.get_latest_prices(
            staging.filter_bars_with_close(self.inputs["price_bars"]), self.layout
        )

    @_table
    def current_values(self) -> DataFrame:
        """The current values of both providers together."""
        return staging.union_providers(self.observations, self.stage_prices)

    @_table
    def metadata_documents(self) -> DataFrame:
        """The metadata document of each batch."""
        return self.inputs["series_metadata"]

    @_table
    def quarantined_metadata(self) -> DataFrame:
        """The metadata documents that are broken, unchanged."""
        return metadata.find_malformed_documents(self.metadata_documents)

    @_table
    def stage_metadata(self) -> DataFrame:
        """The provider's newest description of each series."""
        return metadata.get_latest_descriptions(self.metadata_documents)

    @_table
    def fetch_targets(self) -> DataFrame:
        """The series to fetch, with their cadences."""
        return catalog.fetch_targets(self.inputs["series_entries"])

    @_table
    def series_catalog(self) -> DataFrame:
        """The configured series and their components."""
        return catalog.series_catalog(self.inputs["series_entries"])

    @_table
    def derived_series(self) -> DataFrame:
        """The two liquidity series."""
        if not self.layout:
            return derived.compute_linear_combinations(self.observations)
        sums = derived.compute_linear_combinations(
            self.observations.repartition(self.layout.economy_tasks, *ECONOMY_KEYS)
        )
        return sums.sortWithinPartitions("series_id", *ECONOMY_KEYS, "observation_date")

    @_table
    def all_observations(self) -> DataFrame:
        """Fetched and derived values together."""
        return facts.all_observations(self.observations, self.derived_series)

    @_table
    def monthly_panel(self) -> DataFrame:
        """The monthly features that the signal rules read."""
        return panel.monthly_panel(self.monthly_levels(), self.settings)

    @_table
    def complete_days(self) -> DataFrame:
        """The days on which every tenor of the yield curve printed."""
        return curves.complete_days(self.observations)

    @_table
    def series_dimension(self) -> DataFrame:
        """Mart: the catalog with the provider's descriptions."""
        return catalog.series_dimension(self.series_catalog, self.stage_metadata)

    @_table
    def observation_facts(self) -> DataFrame:
        """Mart: all values with their recession and display flags."""
        return facts.observation_facts(
            self.all_observations, self.observations, self.timeline
        )

    @_table
    def regime(self) -> DataFrame:
        """Mart: each month's season, phase, flags and stance."""
        return signals.regime(self.monthly_panel, self.settings, self.timeline)

    @_table
    def yield_curve(self) -> DataFrame:
        """Mart: the curve now, six months ago and twelve months ago."""
        if not self.layout:
            return curves.build_curve_snapshots(self.complete_days)
        candidates = curves.filter_to_snapshot_days(
            self.observations, self.layout.n_economies
        )
        return curves.build_curve_snapshots(curves.complete_days(candidates))

    @_table
    def indicator_monitor(self) -> DataFrame:
        """Mart: each indicator beside its thresholds."""
        return monitor.indicator_monitor(self.regime, self.rule_table("indicators"))

    @_table
    def monitor_caps(self) -> DataFrame:
        """Mart: axis caps for the indicators that spike."""
        return monitor.monitor_caps(self.indicator_monitor, self.timeline)

    @_table
    def stance_episodes(self) -> DataFrame:
        """Mart: the defensive episodes."""
        return episodes.stance_episodes(self.regime)


class MergedWarehouse(Warehouse):
    """The warehouse of an archive together with landed files, and with rows that an earlier build has staged.

    Its ``inputs`` also have the landed statistics batches that the archive lacks, for those who study single batches.

    Args:
        files: Gives the landed files, if there are any. It is not called unless a table needs them.
        earlier: Rows of the ``MERGED_TABLES`` that stay, from batches that are neither in the archive nor the files.
    """

    def __init__(
        self,
        archive: Inputs,
        files: Callable[[], DataFrame] | None,
        earlier: Mapping[str, DataFrame],
        *configuration: SignalSettings | Timeline,
        **options: Any,
    ):
        inputs = (
            InputOverlay(archive, documents.ARCHIVE_TABLES, self._with_unarchived)
            if files
            else archive
        )
        super().__init__(inputs, *configuration, **options)
        self._archived = Warehouse(archive, layout=self.layout)
        self._files = files
        self._earlier = earlier

    @_table
    def landed_files(self) -> DataFrame:
        """The files that are merged."""
        return self._files()

    @_table
    def stage_observations(self) -> DataFrame:
        """The current record of each series and date."""
        records = self._archived.records.select(*staging.OBSERVATION_COLUMNS)
        known = self._with_earlier("stage_observations", records)
        if self._files:
            return self._with_landed(known, STATISTICS)
        return staging.current_observations(known, self.layout)

    @_table
    def observations(self) -> DataFrame:
        """The current value of each series and date."""
        return self.stage_observations.select(*staging.VALUE_COLUMNS)

    @_table
    def stage_prices(self) -> DataFrame:
        """The current close of each index and exchange date."""
        known = self._with_earlier("stage_prices", self._archived.stage_prices)
        return self._with_landed(known, EQUITIES) if self._files else known

    @_table
    def metadata_documents(self) -> DataFrame:
        """The metadata document of each batch. A landed one replaces any other."""
        known = self._with_earlier(
            "metadata_documents", self._archived.metadata_documents
        )
        if not self._files:
            return known
        landed = documents.metadata_documents(self.landed_files)
        return known.join(landed, list(BATCH_KEYS), "left_anti").unionByName(landed)

    @_table
    def quarantined_records(self) -> DataFrame:
        """The archived records without a readable date, unchanged."""
        return self._with_earlier(
            "quarantined_records", self._archived.quarantined_records
        )

    @_table
    def quarantined_responses(self) -> DataFrame:
        """The landed responses that are broken or misplaced, and their records without a readable date."""
        if self._files:
            rejected = documents.find_rejected_responses(self.landed_files)
        else:
            rejected = create_empty_df(
                self.inputs["series_entries"].sparkSession, documents.REJECTED_SCHEMA
            )
        return self._with_earlier("quarantined_responses", rejected)

    def _with_earlier(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.unionByName(self._earlier[name]) if name in self._earlier else rows

    def _with_landed(self, known: DataFrame, provider: str) -> DataFrame:
        records = self.resolve(
            "landed_records",
            lambda: documents.extract_response_records(self.landed_files),
        )
        return staging.upsert_landed_records(
            known, staging.filter_by_provider(records, provider), self.layout
        )

    def _with_unarchived(self, name: str, rows: DataFrame) -> DataFrame:
        located = (
            add_path_columns(self.landed_files)
            .filter(documents.is_batch_file())
            .filter(f"provider = '{STATISTICS}'")
        )
        unarchived = located.join(
            rows.select(*BATCH_KEYS).distinct(), list(BATCH_KEYS), "left_anti"
        )
        return rows.unionByName(documents.to_archive_rows(unarchived, name))


def create_warehouse(
    archive: Inputs,
    files: Callable[[], DataFrame] | None,
    *configuration: SignalSettings | Timeline,
    earlier: Mapping[str, DataFrame] | None = None,
    **options: Any,
) -> Warehouse:
    """A ``MergedWarehouse``, or a plain one if there is only an archive."""
    if files is None and earlier is None:
        return Warehouse(archive, *configuration, **options)
    return MergedWarehouse(archive, files, earlier or {}, *configuration, **options)

"""Streaming jobs over fetched records. Results are independent of arrival order.

State is kept in the stored tables rather than Spark's state store, which would retain a second copy
of every observation indefinitely. The tables are partitioned by economy and date, and a micro-batch
reads only the affected partitions: refetching two years does not scan the preceding decades.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import alias_columns
from macrotide.functions.months import truncate_to_month
from macrotide.operators.selection import JoinPrefilter
from macrotide.plans import staging
from macrotide.plans.facts import build_monthly_summaries
from macrotide.plans.levels import monthly_levels, required_statistics_series
from macrotide.plans.panel import monthly_panel
from macrotide.plans.signals import regime
from macrotide.plans.vintages import fetched_values, find_revisions
from macrotide.session import run_concurrently
from macrotide.settings import DEFAULT_SIGNALS, SignalSettings
from macrotide.sources.inputs import SCHEMAS
from macrotide.sources.store import TableStore
from macrotide.streaming.job import StreamingJob
from macrotide.streaming.tables import (
    DEFAULT_PARTITIONING,
    IncrementalTable,
    Partitioning,
    Transform,
    make_dedup_merge,
)
from macrotide.vocabulary import (
    ECONOMY_KEYS,
    EQUITIES,
    OBSERVATION_KEYS,
    SERIES_KEYS,
    STATISTICS,
)

_SERIES_KEY_SCHEMA = "economy_id bigint, series_id string"
_OBSERVATION_KEY_SCHEMA = f"{_SERIES_KEY_SCHEMA}, observation_date date"
_VALUE_SCHEMA = (
    f"{_OBSERVATION_KEY_SCHEMA}, value double, realtime_start date, ingested_at date"
)


class CurrentObservationsJob(StreamingJob):
    """Maintains the current record per series and date. Records without a parseable date are quarantined."""

    name = "current_view"
    reads = ("raw_observations",)

    def __init__(
        self, store: TableStore, partitioning: Partitioning = DEFAULT_PARTITIONING
    ):
        super().__init__(store)
        self.view = IncrementalTable(
            self.store,
            "view",
            f"{_OBSERVATION_KEY_SCHEMA}, value double, realtime_start date, realtime_end date, ingested_at date",
            _partition_by_series(staging.current_observations),
            partitioning.by_economy_and("observation_date"),
        )
        self.quarantine = IncrementalTable(
            self.store, "quarantine", SCHEMAS["raw_observations"]
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.store.spark,
            lambda: self.view.upsert(batch_id, staging.parse_records(rows)),
            lambda: self.quarantine.upsert(
                batch_id, staging.find_undated_records(rows)
            ),
        )

    def result(self) -> DataFrame:
        return self.view.read()


class MonthlyMeansJob(StreamingJob):
    """Maintains the monthly mean and month-end value of each series.

    A revision replaces the previous value for its date, so the months affected by a micro-batch are
    recomputed from the current values. A month with no remaining values is dropped from the result.
    """

    name = "monthly_means"
    reads = ("raw_observations",)

    def __init__(
        self, store: TableStore, partitioning: Partitioning = DEFAULT_PARTITIONING
    ):
        super().__init__(store)
        self.values = _create_current_values_table(
            self.store, partitioning.by_economy_and("observation_date")
        )
        self.months = IncrementalTable(
            self.store,
            "months",
            f"{_SERIES_KEY_SCHEMA}, month date, n_values bigint, mean_value double, last_value double, last_date date",
            _partition_by_series(make_dedup_merge([*SERIES_KEYS, "month"])),
            partitioning.by_economy_and("month"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return staging.parse_records(stream).drop("realtime_end")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        upserted_df, partitions = self.values.upsert(batch_id, rows)
        prefilter = _build_time_range_filter(
            upserted_df, truncate_to_month("observation_date")
        )
        self.months.upsert(
            batch_id, build_monthly_summaries(self.values.read(prefilter, partitions))
        )

    def result(self) -> DataFrame:
        return self.months.read().filter("n_values > 0")


class RevisionLogJob(StreamingJob):
    """Maintains a log of value revisions, based on fetch order rather than arrival order.

    A late-arriving batch can add, update or remove log rows. The log is therefore recomputed for the
    dates affected by each micro-batch, and stale rows are retracted.
    """

    name = "revision_log"
    reads = ("raw_observations",)
    _KEY = (*OBSERVATION_KEYS, "revised_at")

    def __init__(
        self, store: TableStore, partitioning: Partitioning = DEFAULT_PARTITIONING
    ):
        super().__init__(store)
        partition_expr = partitioning.by_economy_and("observation_date")
        self.fetched = IncrementalTable(
            self.store, "fetched", _VALUE_SCHEMA, fetched_values, partition_expr
        )
        self.log = IncrementalTable(
            self.store,
            "log",
            f"{_OBSERVATION_KEY_SCHEMA}, revised_at date, old_value double, new_value double, kind string",
            make_dedup_merge(self._KEY, ["increment", "kind"]),
            partition_expr,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return staging.parse_records(stream).drop("realtime_end")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        upserted_df, partitions = self.fetched.upsert(batch_id, rows)
        prefilter = _build_time_range_filter(upserted_df, F.col("observation_date"))
        # A tombstone is a row with a null kind. A recomputed row from the same micro-batch takes precedence.
        tombstones_df = (
            self.log.read(prefilter, partitions)
            .filter("kind is not null")
            .select(*self._KEY)
        )
        revisions_df = find_revisions(self.fetched.read(prefilter, partitions))
        self.log.upsert(
            batch_id, revisions_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        return self.log.read().filter("kind is not null")


class RegimeRefreshJob(StreamingJob):
    """Maintains each economy's monthly regime labels from the statistics and price streams.

    One revised value can change every later month, so all labels are recomputed for the economies
    affected by a micro-batch. Only series used by the signals are stored and trigger a recompute.
    Calendars only grow, so stored months never need to be deleted.
    """

    name = "regime_refresh"
    reads = ("raw_observations", "price_bars")

    def __init__(
        self,
        store: TableStore,
        settings: SignalSettings = DEFAULT_SIGNALS,
        partitioning: Partitioning = DEFAULT_PARTITIONING,
    ):
        super().__init__(store)
        self.settings = settings
        self.values = _create_current_values_table(
            self.store, partitioning.by_economy()
        )
        self.prices = IncrementalTable(
            self.store,
            "prices",
            f"{_OBSERVATION_KEY_SCHEMA}, value double, ingested_at date, bar_time timestamp_ntz, close double",
            make_dedup_merge(OBSERVATION_KEYS, staging.BAR_PRECEDENCE),
            partitioning.by_economy(),
        )
        self.labels = IncrementalTable(
            self.store,
            "labels",
            "economy_id bigint, month date, season string, phase string, stance string, n_s int, n_t int, n_h int",
            make_dedup_merge([*ECONOMY_KEYS, "month"]),
            partitioning.by_economy(),
        )

    def prepare(self, raw_observations: DataFrame, price_bars: DataFrame) -> DataFrame:
        """Union both providers' records into one stream so that they share a single checkpoint."""
        return staging.union_providers(
            raw_observations.filter(
                F.col("series_id").isin(required_statistics_series())
            ),
            price_bars,
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        values_result, prices_result = run_concurrently(
            self.store.spark,
            lambda: self.values.upsert(
                batch_id,
                staging.parse_records(staging.filter_by_provider(rows, STATISTICS)),
            ),
            lambda: self.prices.upsert(
                batch_id,
                staging.filter_bars_with_close(
                    staging.filter_by_provider(rows, EQUITIES)
                ),
            ),
        )
        economies_df = (
            values_result.rows.select(*ECONOMY_KEYS)
            .union(prices_result.rows.select(*ECONOMY_KEYS))
            .distinct()
        )
        prefilter = JoinPrefilter(economies_df, ECONOMY_KEYS)
        partitions = values_result.partitions | prices_result.partitions
        levels_df = monthly_levels(
            self.values.read(prefilter, partitions),
            self.prices.read(prefilter, partitions),
        )
        self.labels.upsert(
            batch_id, regime(monthly_panel(levels_df, self.settings), self.settings)
        )

    def result(self) -> DataFrame:
        return self.labels.read()


def _create_current_values_table(
    store: TableStore, partition_expr: str
) -> IncrementalTable:
    merge = _partition_by_series(
        make_dedup_merge(OBSERVATION_KEYS, staging.VALUE_PRECEDENCE)
    )
    return IncrementalTable(store, "values", _VALUE_SCHEMA, merge, partition_expr)


def _partition_by_series(merge: Transform) -> Transform:
    return lambda df: merge(staging.repartition_by_series(df))


def _build_time_range_filter(batch_df: DataFrame, time_col: Column) -> JoinPrefilter:
    """Build a prefilter for rows within each series' time range in a micro-batch.

    A fetch covers a contiguous date range, so one min/max row per series closely approximates the micro-batch.
    """
    ranges_df = batch_df.groupBy(*SERIES_KEYS).agg(
        *alias_columns(first=F.min(time_col), last=F.max(time_col))
    )
    return JoinPrefilter(
        ranges_df,
        SERIES_KEYS,
        "inner",
        where=time_col.between(F.col("first"), F.col("last")),
    )

"""The warehouse's input tables and their declared schemas."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Records from all archived statistics batches, as unparsed strings.
    "raw_observations": """
        economy_id bigint, series_id string, ingested_at date,
        obs_date string, obs_value string, realtime_start string, realtime_end string""",
    # Price bars from all equity index downloads.
    "price_bars": """
        economy_id bigint, series_id string, ingested_at date,
        bar_time timestamp_ntz, utc_offset_minutes int, close_price double, adj_close double""",
    # The metadata document of each archived batch.
    "series_metadata": "economy_id bigint, series_id string, ingested_at date, payload string",
    # The provenance of each archived batch.
    "batch_manifests": """
        economy_id bigint, series_id string, ingested_at date, endpoint string,
        request_params struct<series_id: string, file_type: string, observation_start: string>,
        retrieved_at timestamp_ntz, sha256 string, n_observations bigint,
        observation_start date, observation_end date, title string, frequency_short string""",
    # Files that have landed in the raw folder but are not yet archived.
    "landed_files": "economy_id bigint, file_path string, modified_at timestamp_ntz, file_text string",
    # Request log for the statistics provider, one row per attempt.
    "provider_responses": """
        response_id bigint, economy_id bigint, series_id string, requested_at timestamp_ntz, attempt int,
        request_params struct<series_id: string, file_type: string, observation_start: string, api_key: string>,
        http_status int, error_text string, payload string, meta_payload string""",
    # Manually maintained configuration for each economy, one row per list entry.
    "series_entries": """
        economy_id bigint, list_name string, list_pos bigint, series_id string,
        title_display string, pillar string, freq string, ingest string, origin string,
        inputs array<string>, formula string, symbol string, price_source string, rationale string""",
    # Periods manually labeled by an analyst.
    "marked_periods": """
        period_id bigint, economy_id bigint, period_kind string, period_label string,
        start_month date, end_month date""",
    # Labels and thresholds shared by all economies.
    "rule_entries": "list_name string, entry_key string, entry_json string",
    # Alternative signal settings for the robustness study.
    "scenarios": """
        scenario string, season_window int, season_gate double, phase_window int, phase_confirm int,
        vulnerability_min int, breakdown_min int, recovery_min int, memory_months int,
        require_t1 boolean, spread_source string""",
}

Inputs = Mapping[str, DataFrame]
"""Input tables by name. Can be any mapping, such as a dict of catalog tables. Jobs do not require ``landed_files``."""


class LazyTables(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames that are created lazily on access."""

    def __init__(self, names: Iterable[str], loader: Callable[[str], DataFrame]):
        self._names, self._define = tuple(names), loader

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self._define(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class InputOverlay(LazyTables):
    """View of the input tables that applies ``change(name, df)`` to each table listed in ``names``."""

    def __init__(
        self,
        inputs: Inputs,
        names: Collection[str],
        change: Callable[[str, DataFrame], DataFrame],
    ):
        super().__init__(
            inputs,
            lambda name: change(name, inputs[name]) if name in names else inputs[name],
        )


class ParquetInputs(LazyTables):
    """Input tables read from a folder containing one ``<name>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            SCHEMAS,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(self.path(name)),
        )
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

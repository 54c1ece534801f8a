"""Provider health metrics computed from the request log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.sources.store import TableStore
from macrotide.streaming.job import StreamingJob
from macrotide.streaming.tables import IncrementalTable, make_dedup_merge

_COUNT_EXPRS = {
    "n_requests": "count(*)",
    "n_retries": "count_if(attempt > 1)",
    "n_ok": "count_if(http_status = 200)",
    "n_rejected": "count_if(http_status between 400 and 499)",
    "n_server_errors": "count_if(http_status >= 500)",
    "n_unanswered": "count_if(http_status is null)",
}


class FetchHealthJob(StreamingJob):
    """Counts attempts, retries and failures per ten-minute tumbling window.

    Rows are deduplicated by response ID, however late a duplicate arrives. The state store therefore
    retains every response ID, distributed across partitions and kept on disk.
    """

    name = "fetch_health"
    reads = ("provider_responses",)

    def __init__(self, store: TableStore):
        super().__init__(store)
        schema = ", ".join(
            ["window_start timestamp_ntz", *(f"{name} bigint" for name in _COUNT_EXPRS)]
        )
        merge = make_dedup_merge(["window_start"])
        self.windows = IncrementalTable(
            self.store, "windows", schema, merge, partition="year(window_start)"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests_df = stream.select(
            "response_id", "requested_at", "attempt", "http_status"
        )
        deduplicated_df = requests_df.dropDuplicates(["response_id"])
        counts_df = deduplicated_df.groupBy(F.window("requested_at", "10 minutes")).agg(
            *alias_columns(_COUNT_EXPRS)
        )
        return derive_columns(counts_df, window_start="window.start")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_id, rows)

    def result(self) -> DataFrame:
        return self.windows.read()

"""Partitioning strategy for a build, chosen so that computing and writing a table share one shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns
from macrotide.session import create_local_df, compute_num_tasks
from macrotide.vocabulary import ECONOMY_KEYS

# Salt column that spreads a large economy's series across partitions.
LANE = "_lane"

_SERIES_PER_LANE, _SERIES_PER_TASK = 512, 2048
_ECONOMIES_PER_TASK = 200


class Layout:
    """Assigns each economy to one partition, and so one file, unless it has many series. Eagerly counts ``series``.

    Args:
        series: The economy and series ids in the build. Duplicates are allowed.

    Attributes:
        n_economies: The number of economies in the build.
        economy_tasks: The number of tasks for the monthly tables, where the calendar bounds each economy's row count.
    """

    def __init__(self, series: DataFrame):
        series_counts = series.groupBy(*ECONOMY_KEYS).agg(
            *alias_columns(n_series="count(distinct series_id)")
        )
        large_economy_sql = f"if(n_series > {_SERIES_PER_LANE}, struct(economy_id, ceil(n_series / {_SERIES_PER_LANE})), null)"
        aggregates = alias_columns(
            n_economies="count(*)",
            n_series="sum(n_series)",
            large=f"collect_list({large_economy_sql})",
        )
        spark = series.sparkSession
        totals = series_counts.agg(*aggregates).first()
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self.n_economies = totals.n_economies
        self.economy_tasks = min(
            compute_num_tasks(spark, totals.n_economies, _ECONOMIES_PER_TASK),
            max_buckets,
        )
        self._large = totals.large
        self._record_tasks = compute_num_tasks(
            spark, totals.n_series or 0, _SERIES_PER_TASK
        )

    def place(self, records: DataFrame) -> DataFrame:
        """Repartition ``records``, keeping each series in one partition. Adds the ``LANE`` salt if any economy is split."""
        if not self._large:
            return records.repartition(self._record_tasks, *ECONOMY_KEYS)
        salt_counts = F.broadcast(
            create_local_df(
                records.sparkSession, self._large, "economy_id bigint, _lanes bigint"
            )
        )
        salted = derive_columns(
            records.join(salt_counts, list(ECONOMY_KEYS), "left"),
            {LANE: "pmod(xxhash64(series_id), _lanes)"},
        )
        return salted.drop("_lanes").repartition(
            self._record_tasks, *ECONOMY_KEYS, LANE
        )

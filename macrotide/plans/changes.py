"""Change detection for build inputs, based on their ledger, and for mart rows.

A *ledger* has one entry per batch of each input table, with a digest of the batch contents. The cost of comparing two
ledgers scales with the number of batches, not the number of records.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.columns import (
    Expression,
    as_column,
    derive_columns,
    alias_columns,
)
from macrotide.functions.digests import sum_hashes, row_hash
from macrotide.operators.reshaping import stack_columns, union_all
from macrotide.operators.selection import BloomFilter
from macrotide.operators.versions import classify_changes, unmatched_rows
from macrotide.plans.warehouse import DATED_INPUTS, TABLE_SOURCES, TABLES
from macrotide.session import materialize
from macrotide.sources.raw_folder import METADATA_FILE, RESPONSE_FILE
from macrotide.vocabulary import (
    BATCH_KEYS,
    ECONOMY_KEYS,
    EQUITIES,
    SERIES_KEYS,
    STATISTICS,
)

# Columns that identify a row of each mart within an economy.
MART_KEYS = {
    "series_dimension": ("series_id",),
    "observation_facts": ("series_id", "observation_date"),
    "regime": ("month",),
    "yield_curve": ("snapshot", "tenor_label"),
    "indicator_monitor": ("month", "indicator"),
    "monitor_caps": ("range_key", "indicator"),
    "stance_episodes": ("start_month",),
}
# Expressions that split each economy's rows in the large marts into blocks. All rows of a key fall in the same block.
_BLOCK_KEYS = {
    "observation_facts": "series_id, year(observation_date)",
    "regime": "year(month)",
    "indicator_monitor": "year(month)",
}

# The input table that a discovered document is loaded into, if any.
DOCUMENT_SOURCE = f"""case when file_name = '{RESPONSE_FILE}' and provider = '{EQUITIES}' then 'price_bars'
                           when file_name = '{RESPONSE_FILE}' then 'raw_observations'
                           when file_name = '{METADATA_FILE}' and provider = '{STATISTICS}' then 'series_metadata' end"""

_LEDGER_COLUMN_TYPES = {
    "source": "string",
    "origin": "string",
    "economy_id": "bigint",
    "series_id": "string",
    "ingested_at": "date",
    "file_path": "string",
    "digest": "decimal(38)",
}


def to_ledger_entries(df: DataFrame, **columns: Expression) -> DataFrame:
    """Project ``df`` onto the ledger schema. Columns missing from both ``columns`` and ``df`` are null."""
    column_exprs = {name: name for name in df.columns} | columns
    return df.select(
        *alias_columns(
            {
                name: as_column(column_exprs.get(name, "null")).cast(dtype)
                for name, dtype in _LEDGER_COLUMN_TYPES.items()
            }
        )
    )


def build_table_ledger(table_name: str, df: DataFrame) -> DataFrame:
    """Build an input table's ledger entries: one per batch, one per economy for the configuration, or one for the rules."""
    keys = (
        BATCH_KEYS
        if table_name in DATED_INPUTS
        else [key for key in ECONOMY_KEYS if key in df.columns]
    )
    digests = (
        derive_columns(df, _hash=row_hash(df.columns))
        .groupBy(*keys)
        .agg(*alias_columns(digest=sum_hashes("_hash")))
    )
    return to_ledger_entries(digests, source=F.lit(table_name), origin="'given'")


def document_ledger(entries: DataFrame) -> DataFrame:
    """Build ledger entries for discovered documents, which must have ``sha256`` and ``is_full_fetch`` columns.

    Manifests are excluded because they are not loaded into any table.
    """
    origin = "if(is_full_fetch, 'full_fetch', 'landed')"
    ledger = to_ledger_entries(
        entries, source=DOCUMENT_SOURCE, origin=origin, digest="xxhash64(sha256)"
    )
    return ledger.filter("source is not null")


def diff_ledgers(seen: DataFrame, present: DataFrame) -> DataFrame:
    """Return the ledger entries that a build must process, with ``is_present`` and ``restaged`` flags.

    A newly landed document is merged incrementally into the staged rows. Any other change may have removed records,
    so its series is fully restaged and all entries for that series are returned.
    """
    combined = (
        derive_columns(seen, is_present="false")
        .unionByName(derive_columns(present, is_present="true"))
        .repartition(*SERIES_KEYS)
    )
    entries = combined.groupBy(*_LEDGER_COLUMN_TYPES).agg(
        *alias_columns(is_present="any(is_present)", was_seen="any(not is_present)")
    )
    needs_restaging = F.expr(
        "is_present <> was_seen and (was_seen or origin <> 'landed')"
    )
    flagged = derive_columns(
        entries,
        restaged=F.bool_or(needs_restaging).over(
            Window.partitionBy(*SERIES_KEYS, "source")
        ),
    )
    return flagged.filter("restaged or not was_seen").select(
        "source", *SERIES_KEYS, "file_path", "is_present", "restaged"
    )


def compute_staleness(seen: DataFrame, present: DataFrame) -> DataFrame:
    """Count the processed and unprocessed source batches for each table and each economy in either ledger.

    A batch that was modified or deleted after it was processed also counts as unprocessed (``n_unseen``).
    """
    combined = (
        derive_columns(seen, sign="-1")
        .unionByName(derive_columns(present, sign="1"))
        .filter("economy_id is not null")
    )
    batches = combined.groupBy("source", *BATCH_KEYS).agg(
        *alias_columns(
            was_seen="any(sign < 0)",
            differs="sum(sign) <> 0 or sum(if(sign < 0, -digest, digest)) <> 0",
        )
    )

    def batch_counts_expr(table: str) -> str:
        sources = ", ".join(f"'{source}'" for source in TABLE_SOURCES[table])
        batch_filter = f"source in ({sources}) and ingested_at is not null"
        return f"struct(count_if({batch_filter} and was_seen) as n_batches, count_if({batch_filter} and differs) as n_unseen)"

    economy_counts = batches.groupBy(*ECONOMY_KEYS).agg(
        *alias_columns({table: batch_counts_expr(table) for table in TABLES})
    )
    table_counts = stack_columns(
        economy_counts, ECONOMY_KEYS, "table_name", "counts", TABLES
    )
    return table_counts.select(
        *ECONOMY_KEYS,
        "table_name",
        "counts.*",
        *alias_columns(stale="counts.n_unseen > 0"),
    )


def prune_unchanged_blocks(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return both versions of the marts in ``after`` with nearly all unchanged blocks removed. Scans them eagerly.

    A fetch only changes the most recent years of a few series. Comparing blocks by digest avoids shuffling the
    decades of older data. A Bloom filter false positive keeps the block in both versions, so it cancels out later.
    """
    versions = tuple({name: marts[name] for name in after} for marts in (before, after))
    large_marts = [
        (side, marts, name)
        for side, marts in enumerate(versions)
        for name in marts
        if name in _BLOCK_KEYS
    ]
    if not large_marts:
        return versions

    def block_id_expr(name: str) -> str:
        return f"xxhash64('{name}', economy_id, {_BLOCK_KEYS[name]})"

    hashes = union_all(
        marts[name].select(
            *alias_columns(
                _block=block_id_expr(name),
                side=F.lit(side),
                hash=row_hash(sorted(marts[name].columns)),
            )
        )
        for side, marts, name in large_marts
    )
    digests_differ = sum_hashes("if(side = 0, hash, 0)") != sum_hashes(
        "if(side = 1, hash, 0)"
    )
    block_diffs = hashes.groupBy("_block").agg(*alias_columns(differs=digests_differ))
    changed_blocks = materialize(
        block_diffs.filter("differs").select("_block"), "differing-blocks"
    )
    block_filter = BloomFilter(changed_blocks, ["_block"], changed_blocks.count())
    for _, marts, name in large_marts:
        marts[name] = block_filter.split(
            derive_columns(marts[name], _block=block_id_expr(name))
        )[0].drop("_block")
    return versions


def mart_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff the marts in ``after``, returning one row per changed economy, ``table_name`` and ``row_key``."""
    before, after = prune_unchanged_blocks(before, after)
    unmatched = (
        derive_columns(
            unmatched_rows(before[name], df, ECONOMY_KEYS, MART_KEYS[name]),
            table_name=F.lit(name),
        )
        for name, df in after.items()
    )
    return classify_changes(
        union_all(unmatched), [*ECONOMY_KEYS, "table_name", "row_key"]
    )

-- The mart rows before (-1) and after (1) the change of some day. Unless it is swapped, that between the snapshots.
select date '2026-07-02' as day, economy_id, table_name, row_key, document, if(as_of < day, -1, 1) as side
from snapshot_rows where document is not null

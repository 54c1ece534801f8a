"""Test the raw directory tree and compacted pack files. All documents, including malformed ones, are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from macrotide.sources.raw_folder import RawFolder, add_path_columns
from tests.inputs import RUN_DATE, make_landed_file
from tests.support import rows

CONTENT_COLUMNS = ("economy_id", "file_path", "file_text")
TEXTS = [
    "",
    "\n",
    " padded \r\n\n",
    "\N{ZERO WIDTH NO-BREAK SPACE}é 🙂\0",
    '{"observations": [',
]


def corrupt_files(paths) -> None:
    for path in paths:
        path.write_bytes(b"deliberately corrupted")


def test_compaction_merges_deliveries_and_batch_reads_only_its_row_group(inputs, store):
    raw_folder = RawFolder(store)
    rng = random.Random(1)
    texts = {f"S{i:03}": rng.randbytes(4000).hex() for i in range(200)}
    raw_folder.land(
        inputs(
            landed_files=[make_landed_file(series, RUN_DATE, "old") for series in texts]
        )["landed_files"]
    )
    raw_folder.land(
        inputs(
            landed_files=[
                make_landed_file(series, RUN_DATE, texts[series]) for series in texts
            ]
        )["landed_files"]
    )
    raw_folder.compact(
        inputs(landed_files=[make_landed_file("S000", RUN_DATE, "earlier")])[
            "landed_files"
        ],
        block_bytes=1 << 16,
    )
    corrupt_files(
        [
            *Path(store.root).glob("raw/*/*/*.gz"),
            *Path(store.root).glob("raw_index/*/*/*.parquet"),
        ]
    )
    raw_folder.land(
        inputs(landed_files=[make_landed_file("S199", RUN_DATE, "newest")])[
            "landed_files"
        ]
    )
    assert raw_folder.last_delivery() == 4
    assert dict(
        rows(add_path_columns(raw_folder.files()), "series_id", "file_text")
    ) == texts | {"S199": "newest"}

    [pack_path] = Path(store.root).glob("raw_packs/*/*/*.parquet")
    metadata = pq.read_metadata(pack_path)
    assert metadata.num_row_groups > 10
    start, stop = (
        metadata.row_group(i).column(0).data_page_offset
        for i in (2, metadata.num_row_groups - 1)
    )
    pack_bytes = pack_path.read_bytes()
    pack_path.write_bytes(pack_bytes[:start] + bytes(stop - start) + pack_bytes[stop:])
    pack_path.with_name(f".{pack_path.name}.crc").unlink()
    assert rows(raw_folder.batch(1, "S000", RUN_DATE), "file_text") == [
        (texts["S000"],)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        raw_folder.batch(1, "S100", RUN_DATE).collect()

"""Streams equal their batch counterparts, across several files and a restart."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from marketlens.operators.ratings import merge_running_ratings
from marketlens.session import read_written, write_once
from tests.whole_log import TABLES


def split_into_files(src: str, folder: str, parts: int, key: str) -> list[str]:
    """Write ``src`` as ``parts`` files, rows dealt round-robin by key so later files hold earlier keys."""
    table = pq.read_table(src)
    keys = table.column(key).to_pylist()
    files = []
    for i in range(parts):
        mask = pa.array([(k or 0) % parts == (parts - 1 - i) for k in keys])
        f = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), f)
        files.append(f)
    return files


def staged(snap: str, name: str, key: str, parts: int = 3):
    """A staging folder and the split files, to be moved into the source folder one by one."""
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return stage, src, split_into_files(os.path.join(snap, f"{name}.parquet"), stage, parts, key)


def test_files_of_an_interrupted_write_do_not_count(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(10)
    # Made-up remains of a write that was cut off before its commit ended.
    rows.write.parquet(f"{folder}/batch=0/attempt=cut")
    os.remove(f"{folder}/batch=0/attempt=cut/_SUCCESS")
    for _ in range(2):
        write_once(rows, f"{folder}/batch=0")
    assert read_written(spark, f"{folder}/batch=*").count() == 10

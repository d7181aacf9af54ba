import re
from pathlib import Path

from citydesk import session


def get_resident_bytes(spark):
    pid = spark.sparkContext._gateway.proc.pid
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
    )


def test_releases_freed_native_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    block_size = 100_000
    blocks = [allocate(block_size) for _ in range(2_000)]
    for block in blocks:
        fill(block, 1, block_size)
    # Keep some blocks allocated between the freed ones so libc cannot trim the heap automatically.
    retained_blocks = blocks[49::50]
    for block in {*blocks} - {*retained_blocks}:
        free(block)

    rss_before = get_resident_bytes(spark)
    assert session.release_freed_memory(spark)
    released_bytes = rss_before - get_resident_bytes(spark)
    for block in retained_blocks:
        free(block)
    assert released_bytes > block_size * len(blocks) / 2


def test_memory_release_is_noop_when_jvm_lacks_trim_command(spark, monkeypatch):
    monkeypatch.setattr(session, "_TRIM_COMMAND", "noSuchCommand")
    assert not session.release_freed_memory(spark)

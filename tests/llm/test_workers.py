import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from msgsift.llm.workers import replace_column


def test_worker_releases_memory_after_task_completes(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_and_report_rss(texts):
        buffers = [pa.allocate_buffer(4 << 20) for _ in range(50)]
        for buffer in buffers:
            np.frombuffer(buffer, np.uint8).fill(1)
        return [pa.array([os.getpid()]), pa.array([get_rss_bytes(os.getpid())])]

    texts_df = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    (worker_stats,) = replace_column(
        texts_df, "text", "pid bigint, peak bigint", allocate_and_report_rss
    ).collect()
    assert get_rss_bytes(worker_stats.pid) < worker_stats.peak - (150 << 20)

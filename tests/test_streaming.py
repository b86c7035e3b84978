"""The line stream resumes from its checkpoint: each line exactly once across restarts."""

from __future__ import annotations

import os
import tempfile

from varejo.config import MERCADO_AURORA
from varejo.streaming.lines import parse_available_lines


def _write(spark, folder, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_restart_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="varejo-stream-")
    source, sink, ckpt = (os.path.join(root, p) for p in ("source", "sink", "checkpoint"))
    _write(spark, source, [("f1", i, f"{i};a") for i in range(1, 51)])
    first = parse_available_lines(spark, source, sink, ckpt, MERCADO_AURORA)
    assert first.count() == 50
    _write(spark, source, [("f2", i, f"{i};b;\\N") for i in range(1, 31)])
    second = parse_available_lines(spark, source, sink, ckpt, MERCADO_AURORA)
    assert second.count() == 80
    assert second.select("file_name", "line_no").distinct().count() == 80
    again = parse_available_lines(spark, source, sink, ckpt, MERCADO_AURORA)
    assert again.count() == 80
    assert again.where("file_name = 'f2'").where("bandeira IS NULL").count() == 30

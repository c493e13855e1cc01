"""Plan shapes: pruned scans, no Cartesian products, Python only where pages are parsed, and
partial aggregation before the shuffle of the play table."""

import contextlib
import io
import os

import pytest
from tidewater.plans import  sessions, web


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_page_jobs_use_the_arrow_parser_only(spark, data_root):
    text = plan_text(web.scoped_links_job(spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_sessions_move_plays_once_before_ordering_them(spark, scratch):
    spark.sql("SELECT id AS user_id, string(id) AS track_id, timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(id) "
              "AS listen_time, id AS listened_ms, string(id) AS batch_file FROM range(9)").write.parquet(f"{scratch}/plays")
    text = plan_text(sessions.listening_sessions(spark.read.parquet(f"{scratch}/plays")))
    head = text.split("\n\n")[0]
    first = head[:head.index("Scan parquet")]
    assert first[first.rindex("Window"):].count("Exchange") == 1

"""Streaming and merge jobs end equal to the batch queries over the whole table,
whatever the micro-batch split, and survive a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairlens.plans import jobs
from pairlens.plans import ingest, maintained
from pairlens.streaming import payloads, prices, requests
from tests.compare import assert_same_frames


def _split_table(src_dir: str, name: str, out_base: str, parts: int) -> None:
    """Write table ``name`` as a folder of ``parts`` files in arrival order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(out_base, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def split_dir(tiny_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("split"))
    for name in ("price_history", "profile_payloads", "news_payloads", "comparison_requests"):
        _split_table(tiny_dir, name, base, 4)
    return base


STREAMS = {
    "prices": (prices.stream_price_history, jobs.ingest_price_history_job),
    "profiles": (payloads.stream_profile_latest, jobs.ingest_profiles_job),
    "articles": (payloads.stream_news_articles, None),
    "pair demand": (requests.stream_pair_demand, jobs.pair_demand_job),
    "scoreboard": (prices.stream_scoreboard, jobs.scoreboard_job),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_goes_on_after_a_failed_write_and_new_files(spark, tiny_dir, scratch_dir, monkeypatch, name):
    run, batch = STREAMS[name]
    base, more = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "more")
    for table in ("price_history", "profile_payloads", "news_payloads", "comparison_requests"):
        _split_table(tiny_dir, table, more, 3)
        os.makedirs(os.path.join(base, f"{table}.parquet"))
        for part in ("part-000", "part-001"):
            shutil.copy(os.path.join(more, f"{table}.parquet", f"{part}.parquet"), os.path.join(base, f"{table}.parquet"))
    publish, calls = maintained._publish, []

    def fail_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made-up failure between writing and publishing")
        publish(*args)

    monkeypatch.setattr(maintained, "_publish", fail_second)
    target = os.path.join(scratch_dir, "out")
    with pytest.raises(Exception, match="made-up failure"):
        run(spark, base, target, max_files_per_trigger=1)
    run(spark, base, target, max_files_per_trigger=1)
    for table in ("price_history", "profile_payloads", "news_payloads", "comparison_requests"):
        shutil.copy(os.path.join(more, f"{table}.parquet", "part-002.parquet"), os.path.join(base, f"{table}.parquet"))
    got = run(spark, base, target, max_files_per_trigger=1)
    expected = batch(spark, tiny_dir) if batch else run(spark, more, os.path.join(scratch_dir, "whole"), max_files_per_trigger=1)
    assert_same_frames(got, expected)


def test_merge_price_batches_in_any_order(spark, tiny_dir, scratch_dir):
    raw = spark.read.parquet(os.path.join(tiny_dir, "price_history.parquet"))
    late = raw.where("fetch_id % 3 = 0")
    early = raw.where("fetch_id % 3 <> 0")
    got = ingest.merge_price_batches(spark, scratch_dir + "/prices", [late, early, late, early])
    assert_same_frames(got, jobs.ingest_price_history_job(spark, tiny_dir))


def test_stream_news_articles_first_seen(spark, split_dir, tiny_dir, scratch_dir):
    got = payloads.stream_news_articles(spark, split_dir, scratch_dir, max_files_per_trigger=1)
    archive = jobs.news_article_archive_job(spark, tiny_dir)
    assert got.count() == archive.count()
    joined = got.join(archive.select("uuid", "first_seen"), ["uuid", "first_seen"])
    assert joined.count() == archive.count()


def _log_file(folder: str, number: int, rows: list) -> None:
    """One file of a made-up request log: (request_id, hours since the start, session)."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    columns = {"request_id": [r[0] for r in rows], "requested_at": [start + dt.timedelta(hours=r[1]) for r in rows],
               "session_id": [r[2] for r in rows]}
    schema = pa.schema([("request_id", pa.int64()), ("requested_at", pa.timestamp("us", "UTC")), ("session_id", pa.string())])
    pq.write_table(pa.table(columns, schema), f"{folder}/part-{number:03d}.parquet")


def test_request_hours_are_final_once_closed(spark, scratch_dir, monkeypatch):
    rng, log = random.Random(7), f"{scratch_dir}/comparison_requests.parquet"
    os.makedirs(log)
    rows = [(k, k / 9, f"s{rng.randrange(30)}") for k in range(9 * 24 * 40)]
    # some rows reach the log up to six days late, some twice
    arrival = sorted(rows, key=lambda r: r[1] + (rng.random() * 144 if rng.random() < 0.2 else 0))
    arrival += rng.sample(arrival[-500:], 50)
    step = len(arrival) // 4 + 1
    files = [arrival[k : k + step] for k in range(0, len(arrival), step)]
    for k in (0, 1, 2):
        _log_file(log, k, files[k])

    def exact():
        counted = {}
        for r in {r for k in range(len(os.listdir(log))) for r in files[k]}:
            counted.setdefault(int(r[1]), []).append(r[2])
        return {h: (len(s), len(set(s))) for h, s in counted.items()}

    def found(df):
        return {int(r.start) // 3600: (r.requests, r.sessions) for r in df.selectExpr(
            "unix_seconds(window_start) - unix_seconds(TIMESTAMP'2024-03-01 00:00:00+00:00') AS start", "requests", "sessions").collect()}

    append, calls = requests._append_hours, []

    def fail_second(*args):
        append(*args)
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made-up failure after the write")

    monkeypatch.setattr(requests, "_append_hours", fail_second)
    with pytest.raises(Exception, match="made-up failure"):
        requests.stream_request_counts(spark, scratch_dir, f"{scratch_dir}/out", max_files_per_trigger=1)
    assert found(requests.stream_request_counts(spark, scratch_dir, f"{scratch_dir}/out", max_files_per_trigger=1)) == exact()
    stored = {p.relative_to(scratch_dir): p.read_bytes() for p in Path(scratch_dir, "out", "final_hours").rglob("*.parquet")}
    closed = spark.read.parquet(f"{scratch_dir}/out/final_hours")
    assert 20 * 24 < closed.count() == closed.select("window_end").distinct().count() < 30 * 24

    # another file, in which one row is too late for its hour
    files[3].append((10**6, 2.5, "late"))
    _log_file(log, 3, files[3])
    after = found(requests.stream_request_counts(spark, scratch_dir, f"{scratch_dir}/out", max_files_per_trigger=1))
    files[3].pop()
    assert after == exact()
    assert all(Path(scratch_dir, p).read_bytes() == content for p, content in stored.items())

"""Streams equal their batch results, also across stops, restarts and repeats."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from leadlens.functions.numeric import rate
from leadlens.plans import ads as A
from leadlens.plans import coverage as CV
from leadlens.plans import deals as DL
from leadlens.sources.tables import Lake, table_path
from leadlens.streaming import streams


def split_into(src: str, dest_dir: str, parts: list[slice], name: str, repeat_last: int = 0):
    """Write slices of a Parquet file as separate part files of a table folder."""
    t = pq.read_table(src)
    os.makedirs(dest_dir, exist_ok=True)
    written = []
    for i, s in enumerate(parts):
        chunk = t.slice(s.start, (s.stop or t.num_rows) - s.start)
        if repeat_last and i == len(parts) - 1:
            chunk = pa.concat_tables([chunk, t.slice(0, repeat_last)])
        p = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        written.append(p)
    return written


def stage(src_folder: str, name: str, scratch: str, first: float):
    """A source folder holding the first share of a table's rows."""
    t = pq.read_table(table_path(src_folder, name))
    n = t.num_rows
    cut = int(n * first)
    folder = os.path.join(scratch, "src")
    split_into(table_path(src_folder, name), os.path.join(folder, f"{name}.parquet"),
               [slice(0, cut // 2), slice(cut // 2, cut)], name)
    return folder, n, cut


def add_rest(src_folder, name, folder, cut, n, repeat):
    t = pq.read_table(table_path(src_folder, name))
    dest = os.path.join(folder, f"{name}.parquet")
    rest = t.slice(cut, n - cut)
    # The last file also repeats rows already delivered in the first files.
    pq.write_table(pa.concat_tables([rest, t.slice(0, repeat)]),
                   os.path.join(dest, "part-900.parquet"))


def test_coverage_stream_equals_batch_across_restart(spark, scratch_dir):
    src = data_dir("sf0.01")
    folder, n, cut = stage(src, "deals", scratch_dir, 0.5)
    out = os.path.join(scratch_dir, "out")
    streams.coverage_stream(spark, folder, out).count()
    add_rest(src, "deals", folder, cut, n, repeat=200)
    got = streams.coverage_stream(spark, folder, out)
    deals = Lake(spark, src).deals
    x = CV.leads(deals, None, None)
    want = x.groupBy("tenant", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("tracked").alias("tracked")).withColumn(
        "pct", rate("tracked", "leads", half_even=True))
    cols = ["tenant", "day", "leads", "tracked", "pct"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_ad_media_stream_equals_batch_across_restart(spark, scratch_dir):
    src = data_dir("odd")
    folder, n, cut = stage(src, "ad_spend", scratch_dir, 0.6)
    out = os.path.join(scratch_dir, "out")
    streams.ad_media_stream(spark, folder, out).count()
    add_rest(src, "ad_spend", folder, cut, n, repeat=300)
    got = streams.ad_media_stream(spark, folder, out)
    want = A.ad_media_daily(Lake(spark, src).ad_spend, None, None)
    cols = ["tenant", "source_id", "day", "spend", "conversations"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_deal_merge_stream_equals_batch_any_order(spark, scratch_dir):
    src = data_dir("sf0.01")
    t = pq.read_table(table_path(src, "deal_updates"))
    # Reverse the arrival order and deliver it in three uneven files.
    t = t.take(pa.array(list(range(t.num_rows - 1, -1, -1))))
    folder = os.path.join(scratch_dir, "src")
    dest = os.path.join(folder, "deal_updates.parquet")
    os.makedirs(dest)
    pq.write_table(t.slice(0, 100), os.path.join(dest, "part-000.parquet"))
    pq.write_table(pq.read_table(table_path(src, "deals")), os.path.join(folder, "deals.parquet"))
    out = os.path.join(scratch_dir, "out")
    streams.deal_merge_stream(spark, folder, out).count()
    pq.write_table(t.slice(100, 2000), os.path.join(dest, "part-001.parquet"))
    pq.write_table(pa.concat_tables([t.slice(2100, t.num_rows - 2100), t.slice(0, 500)]),
                   os.path.join(dest, "part-002.parquet"))
    got = streams.deal_merge_stream(spark, folder, out)
    lake = Lake(spark, src)
    want = DL.deal_merge(lake.deals, lake.deal_updates)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_compaction_keeps_the_current_result(spark, scratch_dir):
    from leadlens.streaming.epochs import compact, read_current, write_epoch
    out = os.path.join(scratch_dir, "result")
    write = write_epoch(out)
    schema = "k string, v long"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)]]
    for i, rows in enumerate(batches[:3]):
        write(spark.createDataFrame(rows, schema), i)
    write(spark.createDataFrame([("a", 99)], schema), 1)  # a replayed batch writes nothing
    assert compact(spark, out, ["k"], schema, min_batches=2)
    write(spark.createDataFrame(batches[3], schema), 3)
    got = sorted(tuple(r) for r in read_current(spark, out, ["k"], schema).collect())
    assert got == [("a", 2), ("b", 7), ("c", 5)]
    assert not compact(spark, out, ["k"], schema, min_batches=2)

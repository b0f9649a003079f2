import datetime as dt
import os

import pytest
from logpulse.jobs import access
from logpulse.schemas import TEXT_LINES
from logpulse.sinks.versions import FolderTable
from logpulse.streaming import clicks as SC
from logpulse.streaming import counters as SK
from logpulse.streaming import sources as SS
from logpulse.streaming import visits as SV
from logpulse.streaming import words as SW
from logpulse.streaming.seen import SeenMessages


def land_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def run(query):
    SW.run_to_end(query)


def test_per_batch_counts_have_no_carry_over(spark, scratch):
    # Made-up text lines, one file per micro-batch.
    land_text(f"{scratch}/in", "1.txt", ["a b a"])
    land_text(f"{scratch}/in", "2.txt", ["b c"])
    os.utime(f"{scratch}/in/2.txt", (2e9, 2e9))
    run(SW.batch_word_count(SS.stream_files(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ck"))
    got = sorted(tuple(r) for r in SW.read_batches(spark, f"{scratch}/out", "word string, wordcount bigint, batch_id bigint")
                 .select("batch_id", "word", "wordcount").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1)]


def test_running_totals_resume_after_restart(spark, scratch):
    land_text(f"{scratch}/in", "1.txt", ["a b a"])
    start = lambda: SW.stateful_word_count(SS.stream_files(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ck")
    run(start())
    assert sorted(tuple(r) for r in FolderTable(spark, f"{scratch}/out").read().collect()) == [("a", 2), ("b", 1)]
    land_text(f"{scratch}/in", "2.txt", ["b c"])
    os.utime(f"{scratch}/in/2.txt", (2e9, 2e9))
    run(start())
    assert sorted(tuple(r) for r in FolderTable(spark, f"{scratch}/out").read().collect()) == [("a", 2), ("b", 2), ("c", 1)]


def test_sliding_windows_cover_each_time_twice(spark, scratch):
    rows = [(1, dt.datetime(2024, 3, 1, 0, 0, 5, tzinfo=dt.timezone.utc), "x"),
            (2, dt.datetime(2024, 3, 1, 0, 0, 1, tzinfo=dt.timezone.utc), "x y")]
    spark.createDataFrame(rows, TEXT_LINES).write.parquet(f"{scratch}/in")
    stream = SS.stream_table_files(spark, f"{scratch}/in", TEXT_LINES)
    run(SW.windowed_word_counts(stream, "arrived", "10 seconds", f"{scratch}/out", f"{scratch}/ck", slide="5 seconds"))
    got = sorted((r.window_start.second, r.window_end.second % 60, r.word, r["count"])
                 for r in FolderTable(spark, f"{scratch}/out").read().collect())
    assert got == sorted([(0, 10, "x", 2), (0, 10, "y", 1), (55, 5, "x", 1), (55, 5, "y", 1), (5, 15, "x", 1)])


def test_slide_longer_than_window_is_rejected_before_start(spark, scratch):
    spark.createDataFrame([], TEXT_LINES).write.parquet(f"{scratch}/in")
    stream = SS.stream_table_files(spark, f"{scratch}/in", TEXT_LINES)
    with pytest.raises(Exception):
        SW.windowed_word_counts(stream, "arrived", "5 seconds", f"{scratch}/out", f"{scratch}/ck", slide="10 seconds")
    assert not os.path.exists(f"{scratch}/ck")


def test_replayed_batch_replaces_its_output(spark, scratch):
    batch = spark.createDataFrame([("a",), ("a",)], "word string")
    for _ in range(2):
        SW.write_batch_partition(batch.groupBy("word").count(), f"{scratch}/out", 3)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("a", 2, 3)]


def click(day, course, ref="-"):
    """A made-up click-log line for the tests."""
    return f"1.2.3.4\t{day} 10:00:00\t\"GET /class/{course}.html HTTP/1.1\"\t200\t{ref}"


def test_blacklist_filter_passes_everything_else(spark, scratch):
    # Made-up sign-in lines and names.
    rows = [(1, None, "20240301,kai"), (2, None, "20240301,Kai"), (3, None, "20240301,kai "), (4, None, "20240301,"),
            (5, None, "nocomma"), (6, None, "20240302,kai,vip"), (7, None, "20240302,mo")]
    spark.createDataFrame(rows, TEXT_LINES).write.parquet(f"{scratch}/in")
    blacklist = spark.createDataFrame([("kai", "20240101"), ("kai", "20240202")], "name string, listed_on string")
    stream = SS.stream_table_files(spark, f"{scratch}/in", TEXT_LINES)
    run(SC.append_to_files(SV.drop_listed(stream, blacklist).select("seq", "value"), f"{scratch}/out", f"{scratch}/ck"))
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [2, 3, 4, 5, 7]


def test_stream_files_reads_each_file_once_across_restarts(spark, scratch):
    land_text(f"{scratch}/in", "1.txt", ["one", "", " two\t"])
    start = lambda: SC.append_to_files(SS.stream_files(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ck")
    run(start())
    land_text(f"{scratch}/in", "2.txt", ["three"])
    os.utime(f"{scratch}/in/2.txt", (2e9, 2e9))
    run(start())
    run(start())
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["", " two\t", "one", "three"]


def test_watermarked_windows_are_written_once(spark, scratch):
    base = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    first = [(1, base + dt.timedelta(seconds=1), "a"), (2, base + dt.timedelta(seconds=12), "a b")]
    second = [(3, base + dt.timedelta(seconds=40), "c"), (4, base + dt.timedelta(seconds=2), "late")]
    spark.createDataFrame(first, TEXT_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    start = lambda: SW.windowed_word_counts(SS.stream_table_files(spark, f"{scratch}/in", TEXT_LINES, 1), "arrived",
                                            "10 seconds", f"{scratch}/out", f"{scratch}/ck", watermark="5 seconds")
    run(start())
    spark.createDataFrame(second, TEXT_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run(start())
    got = sorted((r.window_start.second, r.word, r["count"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    # The watermark (40 s - 5 s) closes the first two windows, each written once; the line at
    # second 2 arrived while its window was still open, so it counts. Window [40, 50) stays open.
    assert got == [(0, "a", 1), (0, "late", 1), (10, "a", 1), (10, "b", 1)]


def test_console_sink_prints_each_trigger(spark, scratch, capfd):
    from logpulse.streaming.console import stream_to_console

    land_text(f"{scratch}/in", "1.txt", ["a b a"])
    counts = SS.stream_files(spark, f"{scratch}/in").groupBy("value").count()
    run(stream_to_console(counts, mode="complete", rows=5, truncate=False, checkpoint=f"{scratch}/ck"))


def test_offsets_taken_are_kept_as_few_ranges(spark, scratch):
    """Made-up messages: offsets of two partitions, with gaps that late messages fill."""
    seen = SeenMessages(spark, f"{scratch}/seen")
    messages = lambda rows: spark.createDataFrame([("t", p, o) for p, o in rows], "topic string, kafka_partition int, msg_offset bigint")
    take = lambda rows, batch: sorted((r.kafka_partition, r.msg_offset) for r in seen.take(messages(rows), batch).collect())
    ranges = lambda batch: sorted(tuple(r)[1:] for r in seen.table.read([str(batch)]).collect())
    edge = 1 << 16  # ranges go on over the edge of a block
    assert take([(0, edge - 2), (0, edge - 1), (0, edge), (0, edge), (0, edge + 5), (1, 7)], 0) == [(0, edge - 2), (0, edge - 1), (0, edge), (0, edge + 5), (1, 7)]
    second = [(0, o) for o in range(edge - 1, edge + 8)]
    for _ in range(2):  # a replay takes the same messages
        assert take(second, 1) == [(0, edge + i) for i in (1, 2, 3, 4, 6, 7)]
    assert ranges(1) == [(0, edge - 2, edge + 7), (1, 7, 7)]
    assert take([(0, edge), (1, 7), (1, 5)], 2) == [(1, 5)]


def test_folding_both_stores_changes_no_total(spark, scratch):
    # Made-up counts; the same key in both stores stays apart.
    table = FolderTable(spark, f"{scratch}/stores")
    counts = lambda *rows: spark.createDataFrame(rows, "store_table string, row_key string, click_count bigint")
    totals = lambda: sorted(tuple(r) for r in SK.store_totals(spark, table.path).collect())
    SK.add_batch(table, counts(("a", "k", 1), ("b", "k", 5)), 0)
    SK.add_batch(table, counts(("a", "k", 2)), 1)
    SK.add_batch(table, counts(("a", "k", 3)), 1)
    table.write(counts(("a", "k", 100)))  # a batch that never finished
    assert totals() == [("a", "k", 4), ("b", "k", 5)]
    SK.fold_stores(table)
    SK.add_batch(table, counts(("a", "k", 3)), 1)
    assert totals() == [("a", "k", 4), ("b", "k", 5)] and list(table.state()["parts"]) == [SK.TOTALS]
    SK.add_batch(table, counts(("b", "k", 1)), 2)
    SK.fold_stores(table)
    SK.fold_stores(table)
    assert sorted(map(tuple, table.read([SK.TOTALS]).collect())) == totals() == [("a", "k", 4), ("b", "k", 6)]

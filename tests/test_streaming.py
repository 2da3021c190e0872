"""Streaming distinct lines: a restart from the checkpoint loses and repeats nothing."""

import datetime as dt

from lakeload.streaming.jobs import (distinct_lines_sink, hourly_sink, new_rows, read_hourly, read_totals,
                                     stream_distinct_lines, stream_status_hourly, totals_sink)


def test_restart_gives_same_distinct_table(spark, tmp_root):
    # Made-up rows with repeats spread over several files.
    src = f"{tmp_root}/in"
    data = [(i % 7, f"k{i % 5}") for i in range(60)]
    df = spark.createDataFrame(data, "nm_part_id long, v string")
    for i in range(4):
        df.where(f"nm_part_id % 4 = {i} OR v = 'k0'").write.mode("append").parquet(src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    target, cp = f"{tmp_root}/out", f"{tmp_root}/cp"
    q = stream_distinct_lines(stream, target, cp, available_now=False)
    q.processAllAvailable()
    q.stop()
    more = spark.createDataFrame([(1, "k1"), (8, "new")], df.schema)
    more.write.mode("append").parquet(src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = stream_distinct_lines(stream, target, cp)
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(target).select("nm_part_id", "v").collect())
    assert got == sorted(set(data) | {(1, "k1"), (8, "new")})


def test_new_rows_are_found_in_one_shuffle(spark, tmp_root):
    # Made-up rows: NULLs in every column, repeats within the batch and of stored rows, a NULL day.
    schema = "nm_part_id string, v string, n int"
    stored = [("1", "a", None), ("1", None, 1), (None, None, None), ("2", "a", 1)]
    batch = [("1", "a", None), ("1", None, None), ("1", None, None), (None, None, None), (None, "b", 1), ("1", "a", 1), ("3", "a", 1)]
    target = f"{tmp_root}/lines"
    write = distinct_lines_sink(spark, target)
    for number, rows in enumerate([stored, batch, batch, []]):
        write(spark.createDataFrame(rows, schema), number)
    got = [tuple(r) for r in spark.read.schema(schema).parquet(target).select("nm_part_id", "v", "n").collect()]
    assert len(got) == len(set(got)) and set(got) == {*stored, *batch}
    found = new_rows(spark.createDataFrame(batch, schema), spark.read.schema(schema).parquet(target))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1 and found.isEmpty()


def _deliver(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_late_repeat_does_not_stop_hourly_counts(spark, tmp_root):
    # Made-up messages: the first one repeats long after its state is due to expire.
    schema = "ds_topic string, ds_value string, nr_offset long, ts_kafka timestamp_ntz"
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    src, target, cp = f"{tmp_root}/in", f"{tmp_root}/out", f"{tmp_root}/cp"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        stream_status_hourly(stream, target, cp).awaitTermination()

    _deliver(spark, src, [("t", "a", 1, day(1))], schema)
    run()
    _deliver(spark, src, [("t", "b", 2, day(9))], schema)
    run()
    _deliver(spark, src, [("t", "a", 3, day(9, 1)), ("t", "a", 4, day(9, 2)), ("t", "c", 5, day(9, 1))], schema)
    run()
    _deliver(spark, src, [("t", "d", 6, day(9, 1))], schema)
    run()
    counts = {r.window_start: r.n_messages for r in read_hourly(spark, target).collect()}
    assert counts[day(1)] == 1 and counts[day(9)] == 1 and counts[day(9, 1)] in (2, 3)


def test_hourly_counts_follow_first_deliveries(spark, tmp_root):
    # Made-up messages: an earlier copy of "a" comes last, and batches are replayed.
    schema = "ds_topic string, ds_value string, nr_offset long, ts_kafka timestamp_ntz"
    at = lambda d, h: dt.datetime(2024, 1, d, h, 30)
    target = f"{tmp_root}/hourly"
    write = hourly_sink(target, compact_every=2)
    for batch, rows in enumerate([[("t", "a", 5, at(1, 9)), ("t", "a", 6, at(1, 10)), ("t", "b", 7, at(1, 9))],
                                  [("t", "a", 8, at(1, 11)), ("t", None, 9, at(1, 11))],
                                  [("t", "a", 4, at(1, 8)), ("t", None, 10, at(1, 12))]]):
        frame = spark.createDataFrame(rows, schema)
        write(frame, batch)
        write(frame, batch)
    counts = {r.window_start.hour: r.n_messages for r in read_hourly(spark, target).collect()}
    assert counts == {8: 1, 9: 1, 11: 1}


def test_totals_changelog_is_compacted(spark, tmp_root):
    target = f"{tmp_root}/totals"
    write = totals_sink(target, compact_every=3)
    for batch, rows in enumerate([[("a", 1, 5), ("b", 1, 1)], [("a", 2, 6)], [("c", 1, 7)], [("b", 4, 2)]]):
        frame = spark.createDataFrame([(t, 2024, 1, n, q) for t, n, q in rows],
                                      "nm_retail string, vl_year int, vl_month int, n_rows long, quantity long")
        write(frame, batch)
    write(frame, batch)  # a replay changes nothing
    assert {r.batch_id for r in spark.read.parquet(target).select("batch_id").distinct().collect()} == {2, 3}
    assert sorted((r.nm_retail, r.n_rows, r.quantity) for r in read_totals(spark, target).collect()) == [
        ("a", 2, 6), ("b", 4, 2), ("c", 1, 7)]

"""Streaming jobs: arrivals in pieces with restarts give the batch answer, exactly once."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import functions as F

from aerolap.plans import menu, traffic
from aerolap.sources import maintenance, tables
from aerolap.streaming import jobs as stream
from tests.conftest import normalize
from tests.test_cases import facts


def _pieces(spark, data_dir, tmp_path, n=3):
    staging = str(tmp_path / "staging")
    tables.ontime(spark, data_dir).repartition(n).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


def _arrive(pieces, land, run, replay_last=False):
    os.makedirs(land, exist_ok=True)
    for i, piece in enumerate(pieces):
        shutil.copyfile(piece, os.path.join(land, f"piece-{i}.parquet"))
        query = run()
        query.awaitTermination()
        assert query.exception() is None
    if replay_last:  # a restart with nothing new must change nothing
        run().awaitTermination()


def test_running_counts_survive_restarts(spark, sf001, tmp_path):
    land, table, ckpt = str(tmp_path / "land"), str(tmp_path / "t"), str(tmp_path / "c")
    _arrive(_pieces(spark, sf001, tmp_path), land,
            lambda: stream.start_flights_per_year(spark, land, table, ckpt), replay_last=True)
    got = normalize(stream.read_flights_per_year(spark, table).collect())
    want = normalize(menu.flights_per_year(tables.ontime(spark, sf001)).collect())
    assert got == want


def test_carrier_penalty_stream_equals_batch(spark, sf001, tmp_path):
    land, table, ckpt = str(tmp_path / "land"), str(tmp_path / "t"), str(tmp_path / "c")
    _arrive(_pieces(spark, sf001, tmp_path), land,
            lambda: stream.start_carrier_penalty(spark, land, table, ckpt))
    got = normalize(stream.read_carrier_penalty(spark, table).collect())
    batch = traffic.carrier_penalty_by_year(tables.ontime(spark, sf001)).drop("year_rank")
    assert got == normalize(batch.collect())


def test_stream_dedup_equals_batch_dedup(spark, odd, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "o"), str(tmp_path / "c")
    _arrive(_pieces(spark, odd, tmp_path, n=4), land,
            lambda: stream.start_dedup(spark, land, out, ckpt), replay_last=True)
    got = stream.read_dedup(spark, out)
    want = maintenance.dedup_rows(tables.ontime(spark, odd))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


class WrittenPlans:
    """Collects the plans of a session's finished queries."""

    class Java:
        implements = ["org.apache.spark.sql.util.QueryExecutionListener"]

    def __init__(self):
        self.plans = []

    def onSuccess(self, name, execution, nanoseconds):
        self.plans.append(execution.executedPlan().toString())

    def onFailure(self, name, execution, error):
        pass


def test_stream_dedup_writes_many_years_without_sorting(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "o"), str(tmp_path / "c")
    # More years than are written side by side, a missing one, and copies in one batch and in both.
    years = [*range(1950, 1960 + stream.OPEN_YEARS), None]
    rows = facts(spark, [{"Year": y, "DepDelay": d} for y in years for d in (1.0, 1.0, None)]).coalesce(1)
    rows.write.parquet(str(tmp_path / "staging"))
    piece, = glob.glob(str(tmp_path / "staging" / "part-*.parquet"))
    ensure_callback_server_started(spark.sparkContext._gateway)
    seen, listeners = WrittenPlans(), spark._jsparkSession.listenerManager()
    listeners.register(seen)
    try:
        _arrive([piece, piece], land, lambda: stream.start_dedup(spark, land, out, ckpt))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        listeners.unregister(seen)
    got = [(r.Year, r.DepDelay) for r in stream.read_dedup(spark, out).collect()]
    assert len(got) == 2 * len(years) and set(got) == {(y, d) for y in years for d in (1.0, None)}
    written = [plan for plan in seen.plans if f"{out}/batch_id=" in plan]
    assert len(written) == 2 and not any("Sort [" in plan for plan in written)
    # The setting is the stream's own.
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_extract_stream_equals_batch_reader(spark, tmp_path):
    from aerolap.sources import extract
    from tests.test_sources import GOOD, HEADER, write

    built = tmp_path / "built"
    # Made-up extract files: good lines, a truncated one, a repeated header, a bad number.
    write(str(built / "a.csv"), "\n".join([HEADER, GOOD, GOOD[:50], ""]))
    write(str(built / "archive" / "b.csv"), "\n".join([HEADER, HEADER, GOOD.replace("10.00", "NA")]))
    write(str(built / "c.CSV"), "\n".join([HEADER, GOOD, GOOD]))
    land, table, quar, ckpt = (str(tmp_path / n) for n in ("land", "t", "q", "c"))
    os.makedirs(land)
    for name in ("a.csv", "archive/b.csv", "c.CSV"):
        os.makedirs(os.path.dirname(os.path.join(land, name)), exist_ok=True)
        shutil.copyfile(str(built / name), os.path.join(land, name))
        q = stream.start_extract_ingest(spark, land, table, quar, ckpt)
        q.awaitTermination()
    typed = stream.read_extract_ingest(spark, table)
    batch = extract.read_extract_typed(spark, str(built))
    assert normalize(typed.select(*batch.columns).collect()) == normalize(batch.collect())
    rejected = stream.read_extract_quarantine(spark, quar)
    want = extract.extract_quarantine(spark, str(built))
    assert normalize(rejected.select(*want.columns).collect()) == normalize(want.collect())


def test_airport_day_upserts_keep_one_row_per_key(spark, sf001, tmp_path):
    land, table, ckpt = str(tmp_path / "land"), str(tmp_path / "t"), str(tmp_path / "c")
    _arrive(_pieces(spark, sf001, tmp_path), land,
            lambda: stream.start_airport_daily_status(spark, land, table, ckpt),
            replay_last=True)
    got = stream.read_airport_daily_status(spark, table)
    assert got.count() == got.select("airport_id", "flight_date").distinct().count()
    flights = tables.ontime(spark, sf001)
    want = flights.groupBy(F.col("OriginAirportID").alias("airport_id"),
                           F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled"),
        F.count(F.when(F.col("DepDelay") > 0, 1)).alias("late"),
        F.sum("DepDelay").alias("delay_sum"), F.count("DepDelay").alias("delay_count"))
    want = want.withColumn("avg_delay", F.col("delay_sum") / F.col("delay_count"))
    assert normalize(got.collect()) == normalize(want.select(*got.columns).collect())


def test_replayed_batch_comes_from_its_staged_copy(spark, tmp_path, monkeypatch):
    """A crash between the two steps of an overwrite leaves the table without its partitions."""
    from aerolap.streaming import upsert as sinks

    staging = str(tmp_path / "staging")
    first = spark.createDataFrame([(i, 0) for i in range(20)], "k int, v int")
    change = spark.createDataFrame([(3, 1), (30, 1)], "k int, v int")
    write = sinks.upsert(str(tmp_path / "table"), ["k"], staging, F.lit("all"))
    write(first, 0)
    monkeypatch.setattr(sinks, "remove_own_folder", lambda *_: None)  # a crash before the clean-up
    write(change, 1)
    emptied = str(tmp_path / "emptied")
    sinks.upsert(emptied, ["k"], staging, F.lit("all"))(change, 1)
    want = {**{i: 0 for i in range(20)}, 3: 1, 30: 1}
    for table in (str(tmp_path / "table"), emptied):
        assert {r.k: r.v for r in sinks.read_upserted(spark, table, "k int, v int").collect()} == want


def test_many_batches_leave_one_row_per_key(spark, tmp_path):
    from aerolap.streaming import upsert as sinks

    table, staging = tmp_path / "table", tmp_path / "staging"
    write = sinks.upsert(str(table), ["k"], str(staging), F.col("k") % 2)
    for batch in range(6):
        write(spark.createDataFrame([(k, batch) for k in (0, 1, 2 * batch)], "k int, v int").distinct(), batch)
    got = {r.k: r.v for r in sinks.read_upserted(spark, str(table), "k int, v int").collect()}
    assert got == {0: 5, 1: 5, 2: 1, 4: 2, 6: 3, 8: 4, 10: 5}
    assert len(glob.glob(f"{table}/part=*/*.parquet")) == 2 and not os.listdir(staging)


def test_small_extract_files_share_a_batch(spark, tmp_path):
    from tests.test_sources import GOOD, HEADER, write
    land, table, bad, ckpt = (str(tmp_path / name) for name in ("land", "t", "q", "c"))
    for i in range(3):
        write(f"{land}/extract-{i}.csv", "\n".join([HEADER, GOOD]))
    stream.start_extract_ingest(spark, land, table, bad, ckpt).awaitTermination()
    assert os.listdir(table) == ["batch_id=0"]
    assert stream.read_extract_ingest(spark, table).count() == 3

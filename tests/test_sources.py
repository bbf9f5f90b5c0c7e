"""Ingest, extract parsing and table-maintenance jobs, each in a fresh temporary folder."""

from __future__ import annotations

import csv
import io
import glob
import os
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aerolap.schema import ONTIME_COLUMN_NAMES, ONTIME_COLUMNS
from aerolap.sources import extract, ingest, maintenance, tables

HEADER = ",".join(f'"{n}"' for n in ONTIME_COLUMN_NAMES) + ","
# A made-up well-formed extract line (values invented for the test).
GOOD = ('2001,1,2,3,5,2001-02-03,"XX","N1",12,10001,"AAA","Town, ST","ST",6,"California",'
        '10002,"BBB","City ""Q"", ST","ST",48,"Texas",1200,1210,10.00,12.00,0.00,,0.00,100.00,'
        ',,,,,')


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def python_split(line):
    return next(csv.reader(io.StringIO(line)))


def test_good_line_matches_python_csv(spark, tmp_path):
    write(str(tmp_path / "x.csv"), "\n".join([HEADER, GOOD, ""]))
    rows = extract.read_extract_typed(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    fields = python_split(GOOD)
    assert len(fields) == 35 and fields[-1] == ""
    r = rows[0]
    assert (r.file_name, r.line_no) == ("x.csv", 2)
    assert r.DestCityName == fields[17] == 'City "Q", ST'
    assert r.OriginCityName == "Town, ST" and r.Year == 2001 and r.DepDelay == 10.0
    assert str(r.FlightDate) == "2001-02-03" and r.CancellationCode is None
    assert [type(r[n]).__name__ for n in ("Year", "DepDelay", "Reporting_Airline")] == [
        "int", "float", "str"]


def test_quarantine_reasons(spark, tmp_path):
    bad_value = GOOD.replace(",0.00,,0.00,", ",NA,,0.00,", 1)
    bad_date = GOOD.replace("2001-02-03", "2001-02-30", 1)
    truncated = GOOD[:60]
    lines = [HEADER, GOOD, truncated, HEADER, bad_value, bad_date, GOOD, ""]
    write(str(tmp_path / "sub" / "y.CSV"), "\n".join(lines))
    write(str(tmp_path / "SupplementaryCSVs" / "L.csv"), '"Code","Description"\n1,"x"\n')
    q = {(r.line_no, r.reason) for r in extract.extract_quarantine(spark, str(tmp_path)).collect()}
    assert q == {(3, "field_count"), (4, "header"), (5, "bad_value"), (6, "bad_value")}
    ok = extract.read_extract_typed(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.line_no) for r in ok) == [("sub/y.CSV", 2), ("sub/y.CSV", 7)]
    # Law: valid + quarantined + empty + one header per file = all lines.
    assert len(ok) + len(q) + 1 + 1 == len(lines)


def test_typed_schema_is_the_fact_schema(spark, tmp_path):
    write(str(tmp_path / "x.csv"), HEADER + "\n" + GOOD)
    df = extract.read_extract_typed(spark, str(tmp_path))
    assert [(f.name, f.dataType) for f in df.schema.fields][2:] == ONTIME_COLUMNS


def test_ingest_layout_and_rerun(spark, tmp_path):
    src = tmp_path / "src"
    for name in ("a.csv", "b.csv.csv", "c.CSV", "sub/d.csv"):
        write(str(src / name), '"k","v"\n1,"x"\n2,"y"\n')
    write(str(src / "Supp" / "e.csv"), '"k"\n1\n')
    target = str(tmp_path / "out")
    got = {r.dataset: r.row_count for r in ingest.ingest_csv_dirs(
        spark, [str(src), str(src / "Supp")], target).collect()}
    assert got == {"a.parquet": 2, "b.csv.parquet": 2, "Supp/e.parquet": 1}
    with pytest.raises(FileExistsError):
        ingest.ingest_csv_dirs(spark, [str(src)], target)


def test_csv_inference(spark, tmp_path):
    write(str(tmp_path / "t.csv"), 'a,b,c,d,e\n"06",-3.00,,"",NA\n')
    r = tables.read_csv(spark, str(tmp_path / "t.csv")).first()
    assert (r.a, r.b, r.c, r.d, r.e) == (6, -3.0, None, None, "NA")


def test_write_by_year_round_trip(spark, tmp_path, sf001):
    flights = tables.ontime(spark, sf001)
    target = str(tmp_path / "by_year")
    counts = {r.year: r.rows for r in maintenance.write_ontime_by_year(flights, target).collect()}
    assert sum(counts.values()) == flights.count()
    back = spark.read.parquet(target).select(*flights.columns)
    assert back.exceptAll(flights).count() == 0 and flights.exceptAll(back).count() == 0
    assert os.path.isdir(os.path.join(target, "Year=1987"))
    one_year = spark.read.parquet(target).where(F.col("Year") == 1999)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan and "(Year#" in plan
    assert one_year.count() == counts.get(1999, 0)
    with pytest.raises(FileExistsError):
        maintenance.write_ontime_by_year(flights, target)


def test_dedup_is_idempotent(spark, tmp_path, odd):
    flights = tables.ontime(spark, odd)
    once = maintenance.dedup_ontime_rows(flights, str(tmp_path / "d1"))
    twice = maintenance.dedup_ontime_rows(once, str(tmp_path / "d2"))
    n = flights.distinct().count()
    assert once.count() == n == twice.count()
    assert once.columns == flights.columns
    with pytest.raises(AnalysisException):
        maintenance.dedup_ontime_rows(flights, str(tmp_path / "d1"))


def test_merge_inserts_once(spark, tmp_path, sf001):
    flights = tables.ontime(spark, sf001)
    table, ref = str(tmp_path / "table"), str(tmp_path / "ref")
    base = spark.read.parquet(sf001 + "/ontime.parquet").orderBy(*flights.columns).limit(3000)
    maintenance.create_table(base, table)
    base.write.parquet(ref)
    expected = flights.distinct().subtract(spark.read.parquet(ref)).count()
    delivered = flights.union(flights.limit(10))  # every row plus some re-deliveries
    first = maintenance.merge_into_table(spark, table, delivered).first()
    assert (first.existing_rows, first.inserted_rows) == (3000, expected)
    assert first.skipped_rows == delivered.count() - expected
    second = maintenance.merge_into_table(spark, table, delivered).first()
    assert (second.existing_rows, second.inserted_rows) == (3000 + expected, 0)


def test_merge_compares_in_full_only_rows_that_may_have_a_copy(spark, tmp_path, sf001):
    flights = tables.ontime(spark, sf001)
    new = maintenance.new_rows_to_insert(flights.where("Month < 7"), flights)
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftAnti, \(_hash#\d+L = _hash#\d+L\)", plan)
    assert new.count() == flights.where("Month > 6").distinct().count()


def test_merge_reads_only_delivered_years(spark, tmp_path, sf001):
    flights = tables.ontime(spark, sf001)
    table = str(tmp_path / "table")
    flights.write.partitionBy("Year").parquet(table)
    year = flights.agg(F.max("Year")).first()[0]
    delivered = flights.where(F.col("Year") == year)
    new = maintenance.new_rows_to_insert(spark.read.parquet(table), delivered)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*Year#\d+ (= {year}|IN \({year}\))", plan)
    assert new.count() == 0


def test_file_names_come_back_unchanged(spark, tmp_path):
    root = tmp_path / "some extracts"
    names = ["a b.csv", "c+d%20.csv"]
    for name in names:
        write(str(root / name), "\n".join([HEADER, GOOD]))
    typed = extract.read_extract_typed(spark, str(root))
    assert sorted(r.file_name for r in typed.collect()) == names


def test_check_columns(spark, sf001):
    flights = tables.ontime(spark, sf001)
    rows = {r.column_name: r for r in maintenance.check_ontime_columns(flights).collect()}
    assert len(rows) == 12 and all(r.present and r.usable for r in rows.values())
    assert rows["DepDelay"].data_type == "double"
    assert rows["Year"].null_rows == 0
    with pytest.raises(ValueError):
        maintenance.check_ontime_columns(flights.drop("Cancelled"))
    with pytest.raises(ValueError):
        maintenance.check_ontime_columns(flights.withColumn("Year", F.col("Year").cast("string")))
    report = maintenance.check_ontime_columns(flights.drop("Cancelled"), fail=False).collect()
    missing = [r for r in report if r.column_name == "Cancelled"][0]
    assert (missing.present, missing.data_type, missing.usable, missing.null_rows) == (
        False, None, False, None)


def _write_table_as_files(lines_table, root):
    """Write each file of a (file_name, line_no, line) table under ``root``."""
    by_file = {}
    for r in lines_table.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        write(os.path.join(root, name), "\n".join(line for _, line in sorted(rows)))


def test_table_and_file_readers_agree(spark, tmp_path, sf001):
    lines = tables.extract_lines(spark, sf001)
    _write_table_as_files(lines, str(tmp_path))
    from_files = extract.read_extract_files(spark, str(tmp_path))
    from_table = extract.classify_lines(extract.flight_lines(extract.lines_with_header(lines)))
    assert from_files.drop("_texts").exceptAll(from_table.drop("_texts")).count() == 0
    assert from_table.drop("_texts").exceptAll(from_files.drop("_texts")).count() == 0
    assert from_files.count() > 0


def test_ingest_with_declared_schema(spark, tmp_path):
    src = tmp_path / "src"
    write(str(src / "a.csv"), '"k","v"\n1,"x"\n2,\n')
    target = str(tmp_path / "out")
    got = ingest.ingest_csv_dirs(spark, [str(src)], target, schema="k long, v string").collect()
    assert [(r.dataset, r.row_count) for r in got] == [("a.parquet", 2)]
    back = spark.read.parquet(target + "/a.parquet")
    assert back.dtypes == [("k", "bigint"), ("v", "string")]
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, None)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, sf001):
    flights = tables.ontime(spark, sf001)
    table = str(tmp_path / "table")
    maintenance.create_table(flights, table)
    before = sorted(os.listdir(table))
    # A delivery whose rows fail while being read, standing in for a broken run.
    broken = flights.withColumn("Year", F.raise_error(F.lit("delivery unreadable")).cast("int"))
    with pytest.raises(Exception):
        maintenance.merge_into_table(spark, table, broken)
    assert sorted(os.listdir(table)) == before
    assert spark.read.parquet(table).count() == flights.count()


def test_column_check_job_fails_the_run(spark, tmp_path, sf001):
    from aerolap import jobs
    folder = tmp_path / "data"
    tables.ontime(spark, sf001).drop("OriginStateFips").write.parquet(str(folder / "ontime.parquet"))
    with pytest.raises(ValueError, match="OriginStateFips"):
        jobs.check_ontime_columns(spark, str(folder))
    assert jobs.check_ontime_columns(spark, sf001).count() == 12


def test_ingest_refuses_two_files_for_one_dataset(spark, tmp_path):
    for folder in ("first", "x/s", "y/s"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "f.csv").write_text("a\n1\n")
    sources = [str(tmp_path / f) for f in ("first", "x/s", "y/s")]
    with pytest.raises(ValueError, match="would both become"):
        ingest.ingest_csv_dirs(spark, sources, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_merge_that_fails_during_the_final_write(spark, tmp_path, sf001, monkeypatch):
    flights = tables.ontime(spark, sf001)
    table = str(tmp_path / "table")
    maintenance.create_table(flights.where("Month < 7"), table)
    rows = flights.where("Month < 7").count()

    def lose_driver(spark, source, target):
        # All files of the delivery are written, and none of them may be visible.
        assert glob.glob(f"{source}/Year=*/*.parquet")
        raise RuntimeError("driver lost")

    with monkeypatch.context() as crash, pytest.raises(RuntimeError):
        crash.setattr(maintenance, "rename_folder", lose_driver)
        maintenance.merge_into_table(spark, table, flights)
    assert maintenance.read_table(spark, table).count() == rows
    again = maintenance.merge_into_table(spark, table, flights).first()
    assert (again.existing_rows, again.inserted_rows) == (rows, flights.where("Month > 6").distinct().count())


def test_files_read_in_splits_keep_line_numbers(spark, tmp_path):
    lines = [HEADER] + [GOOD.replace("10.00", f"{i}.00") if i % 50 else "broken," for i in range(1, 900)]
    write(str(tmp_path / "in" / "large.csv"), "\r\n".join(lines) + "\n")
    write(str(tmp_path / "in" / "small.csv"), "\n".join([HEADER, "", GOOD]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        raw = extract.text_lines(spark.read, str(tmp_path / "in"))
        assert raw.select("_path", "_split").distinct().count() > 10
        typed = extract.read_extract_typed(spark, str(tmp_path / "in")).collect()
        bad = extract.extract_quarantine(spark, str(tmp_path / "in")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no) for r in typed) == sorted(
        [("small.csv", 3)] + [("large.csv", i + 1) for i in range(1, 900) if i % 50])
    assert sorted(r.line_no for r in bad) == [i + 1 for i in range(50, 900, 50)]


def test_scattered_sources_never_share_a_dataset(spark, tmp_path):
    folders = [tmp_path / f for f in ("main", "x/more", "y/more", "y/.more")]
    for i, folder in enumerate(folders):
        folder.mkdir(parents=True)
        for name in ("f.csv", "a[1]*.csv", "f.CSV", "_hidden.csv"):
            (folder / name).write_text("a\n" + "1\n" * (i + 1))
    sources = [str(f) for f in folders] + [f"{folders[0]}/"]
    target = tmp_path / "out"
    made = ingest.ingest_scattered_sources(spark, sources, str(target)).collect()
    assert len(made) == 8 == len({r.dataset for r in made})
    for r in made:
        path = target / r.dataset
        assert target in path.resolve().parents
        assert spark.read.parquet(ingest.literal_path(str(path))).count() == r.row_count
        assert r.row_count == 1 + [str(f) for f in folders].index(os.path.dirname(r.source.split(":", 1)[1]))
    files = sorted(map(str, target.rglob("*")))
    with pytest.raises(FileExistsError):
        ingest.ingest_scattered_sources(spark, sources, str(target))
    assert sorted(map(str, target.rglob("*"))) == files


def test_summary_follows_the_deliveries(spark, tmp_path, sf001):
    from aerolap.sources import summary
    from tests.conftest import normalize

    flights = tables.ontime(spark, sf001)
    table, target = str(tmp_path / "table"), tmp_path / "summary"

    def refresh():
        got = summary.refresh_flight_summary(spark, table, str(target)).collect()
        assert normalize(got) == normalize(
            summary.summarise_flights(maintenance.read_table(spark, table)).collect())
        return {str(p): p.stat().st_mtime_ns for p in target.rglob("year=*/*.parquet")}

    maintenance.create_table(flights.where("Month <= 6"), table)
    first = refresh()
    years = [r[0] for r in flights.select("Year").distinct().orderBy("Year").collect()]
    late = flights.where((F.col("Year") == years[0]) & (F.col("Month") > 6))
    new_year = late.withColumn("Year", F.lit(2050))
    maintenance.merge_into_table(spark, table, late.unionByName(new_year))
    second = refresh()
    changed = {p.split("year=")[1].split("/")[0] for p in second.keys() - first.keys()}
    assert changed == {str(years[0]), "2050"}
    assert refresh() == second
    # The same delivery again adds no rows.
    maintenance.merge_into_table(spark, table, late)
    assert refresh() == second


def test_refresh_reads_no_flights_of_counted_years(spark, tmp_path, sf001):
    from aerolap.sources import summary

    flights = tables.ontime(spark, sf001)
    flights = flights.where("Month <= 6").unionByName(flights.limit(3).withColumn("Year", F.lit(None).cast("int")))
    table, target = tmp_path / "table", str(tmp_path / "summary")
    maintenance.create_table(flights, str(table))
    before = summary.refresh_flight_summary(spark, str(table), target).collect()
    # Damaged on purpose, for this test only: reading these files again would fail.
    for file in table.rglob("*.parquet"):
        file.write_bytes(b"damaged")
    assert sorted(map(str, summary.refresh_flight_summary(spark, str(table), target).collect())) == sorted(
        map(str, before))

"""Tests for CSV ingestion and the cleaned CSV export round trip.

The malformed values in these tests are synthetic.
"""

from __future__ import annotations

import csv
import gzip
import random
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from kerbside.operators.columns import clean_names
from kerbside.plans import staging
from kerbside.queries import ingest
from kerbside.schemas import DRIVER_CSV, STAGED_DRIVERS, STAGED_RIDES
from kerbside.sources.deliveries import (
    Delivery,
    open_delivery,
    read_drivers_csv,
    read_lines,
    read_rides_csv,
)
from kerbside.sources.exports import export_clean_csv, export_to_path, read_export
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore
from tests.comparison import (
    assert_rows,
    assert_same_table,
    get_physical_plan,
    to_sorted_rows,
    find_file_scans,
)
from tests.datasets import (
    DRIVERS_CSV,
    LARGE_SCALE_CONFIG,
    RIDES_CSV,
    create_df,
    create_session,
)

SPECIAL_CHARS = 'a ,"\\\t\r\n#\x00\ufeff'


@pytest.fixture
def scratch_tables(large_scale, monkeypatch):
    """Record the column and row counts of each scratch table the large-scale session writes."""
    shapes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        original_write(writer, path)
        if writer._spark is large_scale:
            shapes.append(
                (len(writer._df.columns), large_scale.read.parquet(path).count())
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shapes


def test_read_does_not_materialize_records(large_scale, scratch_tables, csv_files):
    assert read_rides_csv(large_scale, csv_files[0]).count() == 8
    assert max(n_rows for _, n_rows in scratch_tables) == 1


def test_records_and_rejected_files_match_with_and_without_line_numbers(
    spark, tmp_path
):
    header = DRIVERS_CSV.splitlines()[0]
    (tmp_path / "twice.csv").write_text(f"{DRIVERS_CSV * 20}7,Name,1,City,1,1,x\n")
    (tmp_path / "late header.csv").write_text(f"a title\n{DRIVERS_CSV}")
    (tmp_path / "bad.csv").write_text(DRIVERS_CSV.replace("Age", "City"))
    (tmp_path / "bare.csv").write_text(header)
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "1000"})
    unnumbered = open_delivery(session, str(tmp_path), DRIVER_CSV)
    numbered = Delivery(read_lines(session, str(tmp_path)), DRIVER_CSV)
    assert_same_table(unnumbered.records(), numbered.records())
    assert_same_table(unnumbered.refused_files(), numbered.refused_files())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_preserved_across_input_splits(spark, tmp_path, line_end):
    rng = random.Random(1)
    tokens = ["a", "\n", "\r\n", '"', ","]
    names = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(150)]
    names += ["Ann\nLee", "many\n" * 300]
    with open(tmp_path / "drivers.csv", "w", newline="") as file:
        records = [
            (n, 30, "Miami", 2, 4, "Active", name) for n, name in enumerate(names)
        ]
        headers = sorted(DRIVER_CSV, key="Name".__eq__)
        csv.writer(file, lineterminator=line_end).writerows([headers, *records])
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "300"})
    drivers = read_drivers_csv(session, str(tmp_path), line_breaks=True)
    assert_rows(drivers.select("Driver_ID", "Name"), enumerate(names))


def shuffled_rows(step):
    """Return the total number of shuffle records written by an executed plan."""
    node_type = step.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return shuffled_rows(step.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return shuffled_rows(step.plan())
    metric = step.metrics().get("shuffleRecordsWritten")
    children = map(step.children().apply, range(step.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_multiline_read_shuffles_few_records(spark, tmp_path, monkeypatch):
    session, shuffle_counts = spark.newSession(), []

    def run_and_track_shuffle(df):
        n_rows = len(df.collect())
        shuffle_counts.append(shuffled_rows(df._jdf.queryExecution().executedPlan()))
        return n_rows

    def materialize_spy(df):
        if df.sparkSession is session:
            run_and_track_shuffle(df)
        return materialize(df)

    monkeypatch.setattr("kerbside.sources.deliveries.materialize", materialize_spy)
    (tmp_path / "cities.csv").write_text(
        "".join(f'{n},"New\nYork"\n' for n in range(12_000))
    )
    assert (
        run_and_track_shuffle(read_lines(session, str(tmp_path), line_breaks=True))
        == 12_000
    )
    assert 0 < sum(shuffle_counts) < 240


def test_multiline_read_avoids_redundant_scans_and_regex_matches(
    large_scale, run_plans, csv_files
):
    large_scale.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    drivers = read_drivers_csv(large_scale, csv_files[1], line_breaks=True)
    assert len(drivers.collect()) == 5
    # One scan for the headers and the records that span line bundles, and one for all others.
    assert len(find_file_scans(run_plans, "lines:array")) == 2
    assert get_physical_plan(drivers.select("Age")).count("RLIKE(") == 1


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONFIG], ids=["small", "large"])
def test_reads_headers_of_any_length_and_keeps_malformed_records(
    spark, tmp_path, settings
):
    header = ",".join(DRIVER_CSV)
    note = "a note\n" * 2000
    ana_record = 'x,1,"Ana\nDiaz",1e400\n'
    contents = {
        "long header": f'"{note}",{header}\n{ana_record}{ana_record} \t\n\nx,NA,"",12d\n',
        "short header": f'"a\nb",{header}\r\nx,2,Bo,.5\r\n',
        "open header": f'"{header}\n3,Cy,30\n',
        "late header": f"\n{header}\n4,Di,30\n",
        "only header": header,
        "empty": "",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "5000", **settings}
    )
    drivers = read_drivers_csv(session, str(tmp_path), line_breaks=True)
    expected = [(1, "Ana\nDiaz", None)] * 2 + [(None, None, None), (2, "Bo", 0.5)]
    assert_rows(drivers.select("Driver_ID", "Name", "Age"), expected)
    assert read_drivers_csv(
        session, str(tmp_path / "empty.csv"), line_breaks=True
    ).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.files.maxPartitionBytes": "7000", **LARGE_SCALE_CONFIG},
        {"spark.sql.files.minPartitionNum": "1"},
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.execution.arrow.useLargeVarTypes": "true",
        },
    ],
    ids=["files in many tasks", "files in one task", "tiny batches"],
)
def test_records_and_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, settings
):
    rng = random.Random(2)
    tokens = [b"abc", "é".encode(), b"\xff", b"\n", b"\r\n", b'"', b","]
    contents = [b"".join(rng.choices(tokens, k=size)) for size in (5, 50, 500, 12_000)]
    contents += [
        b'a\n"never\nclosed',
        b'"' + b"long\n" * 3000 + b'"\n\nlast\n',
        b"x" * 9000,
        b"",
    ]
    expected = []
    for n, content in enumerate(contents):
        path, record_lines = tmp_path / f"{n}.csv", []
        path.write_bytes(content)
        lines = content.removesuffix(b"\n").split(b"\n") if content else []
        for line_no, line in enumerate(lines, 1):
            record_lines.append(line)
            text = b"\n".join(record_lines)
            if text.count(b'"') % 2 == 0 or line_no == len(lines):
                start_line_no = line_no + 1 - len(record_lines)
                expected.append(
                    (f"file:{path}", start_line_no, text.rstrip(b"\r").hex())
                )
                record_lines = []
    records = read_lines(
        create_session(spark, settings), str(tmp_path), line_breaks=True
    )
    assert_rows(records.selectExpr("file_id", "line_no", "lower(hex(line))"), expected)


def test_line_numbers_are_sequential_across_input_splits(spark, tmp_path):
    for name, n_lines in (("long.csv", 3000), ("short.csv", 2)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, n_lines + 1)))
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "1000"})
    lines = read_lines(session, str(tmp_path))
    assert lines.count() == 3002
    assert lines.filter("line_no != bigint(line)").count() == 0


def test_each_file_is_parsed_with_its_own_header(spark, csv_files, tmp_path):
    expected = to_sorted_rows(read_rides_csv(spark, csv_files[0]))
    reordered_lines = [
        ",".join(["x", *line.split(",")[::-1]]) for line in RIDES_CSV.splitlines()
    ]
    folder = tmp_path / "mixed"
    (folder / "march").mkdir(parents=True)
    (folder / "march" / "moved.csv").write_text("\n".join(reordered_lines))
    (folder / "packed.csv.gz").write_bytes(gzip.compress(RIDES_CSV.encode()))
    (folder / "from windows.csv").write_bytes(
        RIDES_CSV.replace("\n", "\r\n").encode("utf-8-sig")
    )

    assert len(expected) == 8
    assert_rows(read_rides_csv(spark, str(folder)), expected * 3)


def test_preserves_quotes_and_commas_in_names(spark, csv_files):
    drivers = read_drivers_csv(spark, csv_files[1])
    assert drivers.dtypes == list(DRIVER_CSV.items())
    assert drivers.filter("Driver_ID = 105").first().Name == 'Ross, Eli "E"'


def test_rejected_files_and_malformed_values_are_reported_by_path(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(DRIVERS_CSV.replace("Age", "City"))
    (tmp_path / "good.csv").write_text(DRIVERS_CSV + "\n106,Di Wu,old\n")
    delivery = Delivery(read_lines(spark, str(tmp_path)), DRIVER_CSV)

    good_uri, bad_uri = (f"file:{tmp_path / name}" for name in ("good.csv", "bad.csv"))
    assert_rows(delivery.refused_files(), [(bad_uri, 6, "Age", "City")])
    assert_rows(
        delivery.problems(),
        [
            (good_uri, 8, None, "too_few_cells", None),
            (good_uri, 8, "Age", "not_number", "old"),
        ],
    )
    assert delivery.records().count() == 6


def test_duplicate_column_names_get_numeric_suffixes(spark):
    df = (
        spark.range(1)
        .selectExpr("id", "id", "id", "id")
        .toDF("City", "city_2", "CITY", "(%)")
    )
    assert clean_names(df).columns == ["city", "city_2", "city_2_2", "x"]


def test_export_writes_header_iso_dates_and_na_for_nulls(spark, store):
    rides = create_df(
        spark,
        [(date(2024, 1, 5), None, 'a,"b"')],
        day="date",
        fare="double",
        c="string",
    )
    export_clean_csv(rides.coalesce(1), store, "rides")
    (part_file,) = Path(store.locations("rides")[0]).glob("*.csv")
    assert part_file.read_text() == 'day,fare,c\n2024-01-05,NA,"a,""b"""\n'


@given(
    st.lists(
        st.tuples(
            st.none() | st.text(SPECIAL_CHARS + "\U0001f695", min_size=1),
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
            st.none() | st.dates(),
        ),
        min_size=50,
        max_size=100,
    )
)
def test_export_round_trips_cleaned_values(spark, tmp_path_factory, rows):
    df = create_df(spark, rows, name="string", fare="double", day="date")
    store = TableStore(spark, str(tmp_path_factory.mktemp("export")))
    result = export_clean_csv(df, store, "rows")
    assert sorted(map(repr, to_sorted_rows(result))) == sorted(map(repr, rows))


def test_export_round_trips_special_characters(spark, store):
    strings = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in product(SPECIAL_CHARS, repeat=n)
    ]
    df = create_df(spark, zip(strings, strings), first="string", last="string")
    assert_same_table(export_clean_csv(df, store, "texts"), df)


def test_rerun_overwrites_export(spark, awkward_dir, small_sample_dir, tmp_path):
    ingest.clean_drivers_export(spark, awkward_dir, str(tmp_path))
    rerun_result = ingest.clean_drivers_export(spark, small_sample_dir, str(tmp_path))
    assert_same_table(
        rerun_result, ingest.clean_drivers_export(spark, small_sample_dir)
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_staging_quarantines_rows_with_all_rejection_reasons(
    spark, store, tmp_path, line_breaks
):
    path = tmp_path / "drivers.csv"
    lines = [
        "1,Ana,30.0000005,NA,NA,NA,NA",
        "2,Bo,1.0E12,NA,NA,NA,NA",
        "2,Bo,1,NA,NA,NA,NA",
    ]
    path.write_text(
        "\n".join([",".join(STAGED_DRIVERS), *lines, "NA,Cy,1,NA,NA,NA,NA\n"])
    )

    staged = staging.load_staging(store, str(path), staging.DRIVERS, line_breaks)
    assert_rows(staged.select("driver_id", "age"), [(1, Decimal("30.000001"))])
    assert_rows(
        store.read(staging.DRIVERS.quarantine).selectExpr(
            "name", "unfit_cells.age", "reasons"
        ),
        [
            ("Bo", "1.0E12", "unfit_value,repeated_key"),
            ("Bo", None, "repeated_key"),
            ("Cy", None, "null_driver_id"),
        ],
    )


def test_staging_materializes_once_and_requires_iso_dates(
    large_scale, scratch_tables, tmp_path
):
    days = [
        "2024-02-29",
        " 2024-03-01\t",
        "NA",
        "2024",
        "2024-3-1",
        "2023-02-29",
        "0000-01-01",
    ]
    lines = [f"{n},1,Miami,{day},1,2,3,4,X" for n, day in enumerate(days)]
    (tmp_path / "rides.csv").write_text(
        "\n".join([",".join(STAGED_RIDES), *lines, lines[-1]])
    )
    store = TableStore(large_scale, str(tmp_path / "store"))
    staged = staging.load_staging(store, str(tmp_path / "rides.csv"), staging.RIDES)
    assert_rows(
        staged.select("date"), [(date(2024, 2, 29),), (date(2024, 3, 1),), (None,)]
    )
    assert sum(n_columns >= len(STAGED_RIDES) for n_columns, _ in scratch_tables) == 1


def test_export_to_path_overwrites_only_previous_exports(spark, tmp_path):
    path = tmp_path / "hand-over" / "rides.csv"
    for n_rows in (40, 1):
        export_to_path(spark.range(n_rows), str(path))
        assert spark.read.csv(str(path), header=True).count() == n_rows
    assert len(list(path.parent.glob("_rides.csv.*.superseded"))) == 1
    with pytest.raises(FileExistsError):
        export_to_path(spark.range(1), str(path.parent))


def test_read_export_fails_on_header_mismatch(spark, tmp_path):
    path = tmp_path / "drivers.csv"
    path.write_text(
        ",".join(reversed(STAGED_DRIVERS)) + "\nActive,4,2,Miami,30,Ana,1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(spark, str(path), STAGED_DRIVERS).collect()

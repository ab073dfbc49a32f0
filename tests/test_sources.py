"""Tests for reading landing files, tables and snapshots. Corrupt and malformed files are synthetic."""

import random
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendlens import schema, storage
from spendlens.config import NULL_MARKERS
from spendlens.plans import ingestion
from spendlens.sources import landing
from spendlens.sources.csv_files import read_csv_pages
from spendlens.sources.exports import (
    decode_files,
    extract_records,
    read_workbooks,
    validate_files,
)
from spendlens.sources.stages import read_stage
from spendlens.sources.tables import Table, TableSet
from tests import brute_force
from tests.support import (
    PREAMBLE,
    make_archive_df,
    make_archive_rows,
    assert_same_rows,
    at,
    build_csv_export,
    collect_dicts,
    get_executed_plan,
    write_landing_files,
    order,
    make_record,
    make_staged_df,
    read_table_rows,
    build_text_row_xml,
    collect_tuples,
    build_workbook,
    build_workbook_export,
)

RECORD_COLUMNS = ("_source_file", "line_no", *schema.SOURCE_COLUMNS)


def parse_export_records(spark, files, *columns):
    return collect_tuples(
        extract_records(decode_files(make_archive_df(spark, files))).orderBy(
            "_source_file", "line_no"
        ),
        *columns,
    )


def test_records_match_across_encodings_and_formats(spark):
    records = [
        make_record(
            "OC-1",
            product_description='LED 15", mate\nsegunda línea',
            part_number="007",
        ),
        make_record(" oc-2 "),
    ]
    files = {
        f"{encoding}.csv": build_csv_export(records, encoding)
        for encoding in ("utf-8", "utf-8-sig", "latin-1")
    }
    files["book.XLSX"] = build_workbook_export(records)
    expected = [
        (line_no, *map(record.get, schema.SOURCE_COLUMNS))
        for line_no, record in enumerate(records, 1)
    ]
    assert (
        parse_export_records(spark, files, "line_no", *schema.SOURCE_COLUMNS)
        == expected * 4
    )


def test_headers_are_matched_by_name(spark):
    body = 'Moneda," Sub Total\t",order_id,Orden Electrónica,nro\nPEN,"1,5",first,second,9,surplus\n\r\nPEN\n'
    actual = parse_export_records(
        spark,
        {"a.csv": (PREAMBLE + body).encode()},
        "line_no",
        "order_id",
        "subtotal_pen",
        "row_number",
    )
    assert actual == [(1, "first", "1,5", None), (2, None, None, None)]


def test_null_markers_require_exact_match(spark):
    values = [*(f'"{marker}"' for marker in NULL_MARKERS), "NULL", " NA", "Null"]
    content = (PREAMBLE + "\n".join(["Nro", *values])).encode()
    assert parse_export_records(spark, {"a.csv": content}, "row_number") == [
        (None,)
    ] * (len(values) - 2) + [(" NA",), ("Null",)]


def generate_fuzzed_files(file_count, length):
    rng = random.Random(11)
    tokens = [*',,,""\n\nab ñ', "\r\n", '""', ',"', '",', "NA"]
    files = {}
    for index in range(file_count):
        body = "\n" * rng.randint(0, 2) + "Nro,x,order_id,catalog\r\n"
        body += "".join(rng.choices(tokens, k=rng.randint(0, length))) + '"x"x'
        name = f"snapshot_{index}.csv" if index % 5 == 0 else f"año {index}+[1]%.csv"
        files[name] = (body if index % 5 == 0 else PREAMBLE + body).encode(
            rng.choice(["utf-8-sig", "latin-1"])
        )
    return files


def test_fuzzed_csv_matches_reference_parser(spark):
    files = generate_fuzzed_files(300, 60)
    assert_same_rows(
        parse_export_records(spark, files, *RECORD_COLUMNS),
        brute_force.extract_rows(make_archive_rows(files)),
    )


def test_splitting_oversized_files_across_tasks_preserves_records(
    spark, tmp_path, configure, many_partitions
):
    files = generate_fuzzed_files(6, 2_500)
    files["long_field.csv"] = build_csv_export(
        [make_record("A"), make_record("B", catalog="línea\n" * 600), make_record("C")]
    )
    files["late_latin.csv"] = build_csv_export([make_record("A")] * 30) + "ñ".encode(
        "latin-1"
    )
    files["only_preamble.csv"] = b"x" * 200
    files["small.csv"] = b"\n" * 5 + b"Nro\n1"
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    landing_files = landing.open_landing(
        spark, write_landing_files(tmp_path / "landing", files), max_whole_bytes=100
    )
    pages_df = read_csv_pages(landing_files, records_per_page=7)
    assert pages_df.agg(
        F.max("record_count"), F.count_distinct("file_name")
    ).first() == (7, len(files))
    assert_same_rows(
        collect_tuples(extract_records(pages_df), *RECORD_COLUMNS),
        brute_force.extract_rows(make_archive_rows(files)),
    )


def test_splitting_large_archived_files_preserves_records(spark, many_partitions):
    files = generate_fuzzed_files(10, 400) | {"only_preamble.csv": b"x" * 200}
    pages_df = read_csv_pages(
        make_archive_df(spark, files), records_per_page=3, max_whole_bytes=150
    )
    max_page_sizes = dict(
        collect_tuples(pages_df.groupBy("file_name").agg(F.max("record_count")))
    )
    assert set(max_page_sizes) == set(files)
    assert (
        max(
            max_page_sizes[name]
            for name, content in files.items()
            if len(content) > 150
        )
        == 3
    )
    assert_same_rows(
        collect_tuples(extract_records(pages_df), *RECORD_COLUMNS),
        brute_force.extract_rows(make_archive_rows(files)),
    )


def test_workbook_reader_handles_sparse_cells_and_1904_date_system(spark):
    header = build_text_row_xml(6, ["Nro", *["other"] * 26, "Fecha Publicación"])
    content = build_workbook(
        header + '<row r="9"><c r="AB9" s="1"><v>1</v></c></row>',
        properties='<workbookPr date1904="1"/>',
    )
    assert parse_export_records(
        spark, {"a.xlsx": content}, "row_number", "published_date"
    ) == [(None, "02/01/1904 00:00:00")]


def test_validation_reports_status_for_every_file(spark):
    valid_workbook = build_workbook_export([make_record("A")])
    files = {
        "ok.CSV": build_csv_export([make_record("A", Moneda="PEN")] * 2, "latin-1"),
        "ok.xlsx": valid_workbook,
        "cut.xlsx": valid_workbook[:-40],
        "broken_late.xlsx": build_workbook(
            build_text_row_xml(6, ["Nro"]) + build_text_row_xml(7, ["1"]) + "<row>"
        ),
        "too_wide.xlsx": build_workbook('<row r="6"><c r="ZZZZZZZZ6"/></row>'),
        "blank.xlsx": build_workbook(""),
        "empty.csv": b"",
        "page.csv": b"<html>\n" * 9,
        "header.csv": (PREAMBLE + "Nro, ,Extra ").encode(),
        "snapshot_1.csv": b"order_id,_source_file\nA,old.csv",
        "notes.txt": b"hola",
    }
    report_df = validate_files(make_archive_df(spark, files))
    assert_same_rows(
        collect_tuples(
            report_df,
            "file_name",
            "encoding",
            "status",
            "record_count",
            F.size("missing_columns"),
            "unknown_headers",
        ),
        [
            ("ok.CSV", "latin-1", "ok", 2, 20, ["Moneda"]),
            ("ok.xlsx", None, "ok", 1, 20, []),
            ("cut.xlsx", None, "unreadable", 0, None, None),
            ("broken_late.xlsx", None, "unreadable", 0, None, None),
            ("too_wide.xlsx", None, "unreadable", 0, None, None),
            ("blank.xlsx", None, "no_header", 0, None, None),
            ("empty.csv", "utf-8", "no_header", 0, None, None),
            ("page.csv", "utf-8", "no_header", 0, None, None),
            ("header.csv", "utf-8", "no_records", 0, 26, ["Extra"]),
            ("snapshot_1.csv", "utf-8", "ok", 1, 26, ["_source_file"]),
            ("notes.txt", None, "unsupported", 0, None, None),
        ],
    )


def test_latest_export_excludes_snapshots_and_breaks_ties_by_name(spark):
    files_df = make_archive_df(
        spark,
        dict.fromkeys(
            ["old.csv", "b.csv", "a.xlsx", "snapshot_1.csv", "c.CSV", "d.txt"], b""
        ),
    )
    tied_df = files_df.withColumn(
        "modified_at",
        F.when(F.col("file_name") == "b.csv", at(2)).otherwise(F.col("modified_at")),
    )
    assert collect_tuples(landing.get_latest_export(tied_df), "file_name") == [
        ("a.xlsx",)
    ]
    with pytest.raises(landing.NoReadableExport):
        landing.get_latest_export(files_df.filter("file_name = 'd.txt'"))


def test_open_landing_preserves_names_timestamps_and_empty_files(spark, tmp_path):
    files = {
        "a b+ñ%20[1].csv": b"one",
        "c.gz": b"two",
        "empty +ñ%20.csv": b"",
        "ordenes 10:30.csv": b"three",
    }
    folder = write_landing_files(tmp_path / "landing ñ+%[1]", files)
    columns = schema.EXPORT_FILES.names
    assert_same_rows(
        collect_tuples(landing.open_landing(spark, folder), *columns),
        collect_tuples(make_archive_df(spark, files)),
    )
    single_file = landing.open_landing(spark, f"{folder}/ordenes 10:30.csv")
    assert collect_tuples(single_file, "file_name", "content") == [
        ("ordenes 10:30.csv", b"three")
    ]


def test_unreadable_workbooks_are_all_reported_and_yield_no_records(spark, tmp_path):
    rows_xml = build_text_row_xml(6, ["Nro"]) + "".join(
        build_text_row_xml(row_number, ["1"]) for row_number in range(7, 2_100)
    )
    files = {f"{index}.xlsx": b"PK" for index in range(150)}
    files |= {
        "late.xlsx": build_workbook(rows_xml + "<row>"),
        "good.xlsx": build_workbook_export([make_record("A")]),
    }
    unreadable_table = Table(spark, str(tmp_path))
    assert collect_tuples(
        read_workbooks(make_archive_df(spark, files), unreadable_table), "_source_file"
    ) == [("good.xlsx",)]
    assert sorted(
        name for (name,) in collect_tuples(unreadable_table.read(), "file_name")
    ) == sorted(set(files) - {"good.xlsx"})


@pytest.mark.parametrize(
    "query, suffixes",
    [
        (ingestion.read_csv_exports, ".csv"),
        (ingestion.read_workbook_exports, ".xlsx"),
        (ingestion.extract_exports, (".csv", ".xlsx")),
    ],
)
def test_sample_exports_match_reference_parser(spark, data_root, query, suffixes):
    files = read_table_rows(f"{data_root}/sf0.01", "export_files")
    files = [
        file
        for file in files
        if brute_force.is_export(file["file_name"])
        and file["file_name"].lower().endswith(suffixes)
    ]
    assert_same_rows(
        collect_tuples(query(spark, f"{data_root}/sf0.01"), *RECORD_COLUMNS),
        brute_force.extract_rows(files),
    )


def test_latest_sample_export_matches_reference_parser(spark, data_root):
    files = read_table_rows(f"{data_root}/sf0.01", "export_files")
    candidates = [
        file
        for file in files
        if brute_force.is_export(file["file_name"]) and file["file_name"][-3:].islower()
    ]
    latest_file = min(
        candidates,
        key=lambda file: (-file["modified_at"].timestamp(), file["file_name"]),
    )
    lines_df = ingestion.extract_latest_export(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        collect_tuples(lines_df, *RECORD_COLUMNS),
        brute_force.extract_rows([latest_file]),
    )


def test_sample_validation_report_matches_reference_parser(spark, data_root):
    report = {
        row["file_name"]: row
        for row in collect_dicts(
            ingestion.validate_export_files(spark, f"{data_root}/sf0.01")
        )
    }
    files = read_table_rows(f"{data_root}/sf0.01", "export_files")
    assert len(report) == len(files)
    for file in files:
        row, records = report[file["file_name"]], brute_force.read_file_records(
            file["file_name"], file["content"]
        )
        assert (row["status"] == "ok", row["record_count"]) == (
            bool(records),
            len(records),
        )
        if records:
            assert row["missing_columns"] == [
                name for name in schema.SOURCE_COLUMNS if name not in records[0]
            ]


def test_sample_snapshot_replay_preserves_amounts(spark, data_root):
    expected = [
        (
            file["file_name"],
            line_no,
            record["order_id"],
            brute_force.local_time(record["published_date"]),
            record["subtotal_pen"] and Decimal(record["subtotal_pen"]),
        )
        for file in read_table_rows(f"{data_root}/sf0.01", "export_files")
        if file["file_name"].startswith("snapshot_")
        for line_no, record in enumerate(
            brute_force.read_file_records(file["file_name"], file["content"]), 1
        )
    ]
    replayed_df = ingestion.replay_snapshots(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        collect_tuples(
            replayed_df,
            "_source_file",
            "line_no",
            "order_id",
            "published_date",
            "subtotal_pen",
        ),
        expected,
    )


def test_single_snapshot_replay_prunes_partitions_and_round_trips(spark, workspace):
    content = (
        b"order_id,delivery_quantity,subtotal_pen,_source_file\nA,3.0,1234.5,old.csv\n"
    )
    files_df = make_archive_df(
        spark, {"snapshot_a b.csv": content, "snapshot_2.CSV": content}
    )
    store = workspace.snapshots
    store.import_files(files_df, at(1))
    store.import_files(files_df, at(2))
    assert store.replay(at(3)).count() == 2

    snapshot_df = store.replay(at(3), "snapshot_a b.csv")
    assert "PartitionFilters: [isnotnull(snapshot" in get_executed_plan(snapshot_df)
    assert collect_tuples(
        snapshot_df, "delivery_quantity", "subtotal_pen", *schema.LINEAGE_COLUMNS
    ) == [(3, Decimal("1234.5"), "snapshot_a b.csv", at(3), "1.0.0")]
    round_trip_df = store.replay(at(3), store.save(snapshot_df, at(4)))
    assert collect_tuples(round_trip_df) == collect_tuples(snapshot_df)
    with pytest.raises(FileNotFoundError):
        store.replay(at(3), "snapshot_unknown")


def test_csv_stage_round_trips_edge_case_values(spark, tmp_path, configure):
    edge_case_strings = [
        " padded\t",
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        " ",
        "NULL",
        "null",
        "#1",
        "007",
        "ñ😀",
        "\0",
    ]
    boundary_values = {
        "published_date": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "accepted_date": datetime(1, 1, 1),
        "_extracted_at": datetime(2024, 11, 3, 6, 30, 0, 1, tzinfo=timezone.utc),
        "subtotal_pen": "-99999999999999.9999",
        "unit_price_pen": 0,
    }
    orders = [
        order(value, _pipeline_version=value, **boundary_values)
        for value in edge_case_strings
    ]
    staged_df = make_staged_df(spark, [*orders, {}, {"catalog": ""}])
    table = Table(spark, str(tmp_path / "staged.csv"), schema.STAGED_ORDERS, "csv")
    configure({"spark.sql.session.timeZone": "America/New_York"})
    table.replace(staged_df)
    table.replace(staged_df)
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    assert_same_rows(
        collect_tuples(table.read()),
        collect_tuples(make_staged_df(spark, [*orders, {}, {}])),
    )
    assert_same_rows(
        collect_tuples(read_stage(table, table.folder, "test"), *staged_df.columns),
        collect_tuples(table.read()),
    )
    assert (
        next(Path(table.location()).glob("*/*.csv"))
        .read_bytes()
        .startswith(b"staged_id,row_number,")
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    first_version_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(5).filter(
                F.assert_true(F.col("id") < 4, "made-up failure").isNull()
            )
        )
    assert table.read().count() == 3

    table.replace(table.read().filter("id > 0"))
    assert (table.read().count(), first_version_df.count()) == (2, 3)
    assert [Path(path).name for path in table.superseded()] == ["v000001", "v000002"]


def test_versions_can_exceed_six_digits_and_resolve_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    storage.create_marker(spark, f"{tmp_path}/v999999/_COMPLETE")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    assert [Path(path).name for path in (*table.superseded(), table.location())] == [
        "v999999",
        "v1000000",
    ]

    monkeypatch.delattr(storage, "child_names")
    table.replace(spark.range(3))
    storage.write_small_file(spark, f"{tmp_path}/_LATEST", "999999")
    assert table.read().count() == 3


def test_append_does_not_commit_orphaned_files_from_crashed_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(3))
    # Simulate output left by a task that finished just before its application crashed.
    for folder in [Path(table.location()), *Path(table.location()).glob("*=*")]:
        spark.range(3, 5).write.parquet(
            str(folder / "_temporary" / "0" / "task_202401010000_0001_m_000000")
        )
    table.append(spark.range(3, 5))
    assert sorted(collect_tuples(table.read())) == [(0,), (1,), (2,), (3,), (4,)]


def test_table_set_replace_is_atomic(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace({"a": lambda: spark.range(1), "b": lambda: spark.range(0)})
    with pytest.raises(ZeroDivisionError):
        tables.replace({"a": lambda: spark.range(2), "b": lambda: 1 / 0})
    assert (tables.read("a").count(), tables.read("b").count()) == (1, 0)

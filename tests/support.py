"""Helpers for building test inputs and comparing results. All names, IDs and amounts are synthetic."""

import csv
import io
import math
import os
import re
import zipfile
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from spendlens import schema
from spendlens.config import EXPORT_HEADERS
from spendlens.operators.enrichment import enrich
from spendlens.plans.data_folder import TABLES, table_path
from spendlens.sources.tables import Table

TODAY = date(2024, 7, 1)

DESKTOP = (
    "COMPUTADORA DE ESCRITORIO : PROCESADOR: INTEL CORE I5-13400 RAM: 16 GB DDR5 ALMACENAMIENTO: 1 TB SSD LAN: SI "
    "UNIDAD OPTICA: NO G. F: 36 MESES UNIDAD ACME TORRE 500 SIST. MANEJO RAEE: COLECTIVO"
)
LAPTOP = (
    "COMPUTADORA PORTATIL : PROCESADOR: AMD RYZEN 5 7530U RAM: 8 GB DDR4 ALMACENAMIENTO: 512 GB SSD "
    "UNIDAD ORBIT AIR 14 SIST. MANEJO RAEE: INDIVIDUAL"
)
WORKSTATION = "ESTACION DE TRABAJO : PROCESADOR: 2 X INTEL XEON SILVER 4410Y RAM: 64 GB"

PREAMBLE = 'Listado de órdenes\n\nGenerado,2024-06-30\nFiltro,"todos, todas\n\n'


def at(day, hour=0):
    """Return the UTC timestamp ``day`` days and ``hour`` hours after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day, hours=hour)


def order(order_id, **overrides):
    """Build a cleaned order that passes every filter by default, with ``overrides`` applied."""
    return {
        "order_id": order_id,
        "framework_code": "AM-1",
        "supplier_ruc": 1,
        "supplier_name": "ALFA",
        "entity_ruc": 10,
        "entity_name": "NORTE",
        "order_status": "FORMALIZADO",
        "published_date": datetime(2024, 1, 15, 9),
        "category": "COMPUTADORA DE ESCRITORIO",
        "product_description": DESKTOP,
        "product_brand": "ACME",
        "part_number": "00123",
        "delivery_department": "LIMA",
        "delivery_quantity": 1,
        "unit_price_pen": 100,
        "subtotal_pen": 100,
        "_source_file": "a.csv",
        "_extracted_at": at(20),
        "_pipeline_version": "1.0.0",
        **overrides,
    }


def make_record(order_id, **overrides):
    """Build a raw export record that passes every filter by default, with ``overrides`` applied."""
    return {
        "order_id": order_id,
        "order_status": "Formalizado",
        "published_date": "15/01/2024 09:00:00",
        "supplier_name": "Cañete Cómputo",
        "category": "Computadora de Escritorio",
        "unit_price_pen": "3.000,00",
        "subtotal_pen": "3.000,00",
        **overrides,
    }


def numbered(rows, id_column):
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_arrow_table(spark_schema, rows):
    decimal_columns = [
        field.name for field in spark_schema if isinstance(field.dataType, DecimalType)
    ]
    rows = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    rows = [
        {
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(spark, spark_schema, rows):
    """Create a DataFrame from dicts or tuples. ``spark_schema`` is a StructType or a DDL string."""
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def make_orders_df(spark, rows):
    return enrich(make_df(spark, schema.STORED_ORDERS, rows), TODAY)


def make_staged_df(spark, rows):
    return make_df(spark, schema.STAGED_ORDERS, numbered(rows, "staged_id"))


def write_data_folder(folder, **tables):
    """Write the given tables as Parquet and return the folder path. Unspecified tables are written empty."""
    for name, table_schema in TABLES.items():
        pq.write_table(
            make_arrow_table(table_schema, tables.get(name, [])),
            table_path(folder, name),
        )
    return str(folder)


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect rows as tuples in DataFrame order, optionally selecting only ``columns``."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def evaluate(spark, expression, values, data_type="string"):
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    df = make_df(
        spark, f"number int, value {data_type}", list(enumerate(values))
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("number", expression(df["value"])))
        )
    ]


def _sort_key(row):
    def normalize_value(value):
        if isinstance(value, datetime) and value.tzinfo:
            return str(value.astimezone(timezone.utc))
        return (
            f"{value:.6f}" if isinstance(value, (int, float, Decimal)) else repr(value)
        )

    return tuple(map(normalize_value, row))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(left, float) and right is not None
            assert (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                if use_tolerance
                else left == right
            ), (actual_row, expected_row)


def assert_matches_sql(result_df, query, data_dir):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        expected = conn.sql(query)
        assert result_df.columns == list(expected.columns)
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark):
    """Yield a list populated on exit with the final plan of each query in the block, including checkpoints and writes."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    def format_plan(graph):
        nodes = {node.id(): node.desc() for node in _iter_scala_seq(graph.allNodes())}
        edges = [
            (edge.fromId(), edge.toId()) for edge in _iter_scala_seq(graph.edges())
        ]

        def format_subtree(node, depth):
            children = (
                format_subtree(child, depth + 1)
                for child, parent in edges
                if parent == node
            )
            return f"{' ' * depth}{' '.join(nodes[node].split())}\n{''.join(children)}"

        roots = {parent for _, parent in edges} - {child for child, _ in edges}
        return "".join(format_subtree(root, 0) for root in roots)

    first_id = get_latest_execution_id() + 1
    yield plans
    plans += [
        format_plan(store.planGraph(execution_id))
        for execution_id in range(first_id, get_latest_execution_id() + 1)
    ]


def measure_peak_task_memory(df):
    """Execute ``df`` and return the highest peak execution memory of any task, in bytes."""
    sc = df.sparkSession.sparkContext
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    df.write.format("noop").mode("append").save()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - previous_job_ids
        for stage in tracker.getJobInfo(job).stageIds
    }
    tasks = (
        task
        for stage in stages
        for task in _iter_scala_seq(store.taskList(stage, 0, 10_000))
    )
    return max(task.taskMetrics().get().peakExecutionMemory() for task in tasks)


def _iter_scala_seq(sequence):
    return map(sequence.apply, range(sequence.size()))


def find_plan_ancestors(plan, pattern):
    """Return the ancestors (downstream operators) of each executed plan node that matches ``pattern``."""
    path, ancestors = [], []
    for line in plan.splitlines():
        path[len(line) - len(line.lstrip()) :] = [line.lstrip()]
        if re.search(pattern, line):
            ancestors.append(path[:-1])
    return ancestors


def failing_appends(table_name):
    """Return a context manager that makes appends to ``table_name`` raise OSError."""
    original_append = Table.append

    def mock_append(table, df):
        if table.folder.endswith(table_name):
            raise OSError("made-up failure")
        original_append(table, df)

    return mock.patch.object(Table, "append", mock_append)


def build_export_grid(records):
    """Build an export's header and data rows from the columns present in ``records``."""
    headers = {column: header for header, column in EXPORT_HEADERS.items()}
    columns = list(dict.fromkeys(name for record in records for name in record))
    return [
        [headers.get(name, name) for name in columns],
        *([record.get(name) for name in columns] for record in records),
    ]


def build_csv_export(records, encoding="utf-8"):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(build_export_grid(records))
    return (PREAMBLE + buffer.getvalue()).encode(encoding)


def build_workbook(rows_xml, shared_strings=(), properties=""):
    """Build an XLSX workbook with ``rows_xml`` in its first sheet. Styles 1 and 2 are date formats; 3 is not."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    targets += [("sharedStrings", "sharedStrings.xml"), ("styles", "styles.xml")]
    parts = {
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{properties}'
        '<sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="r{n}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        + "</Relationships>",
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "styles.xml": f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd\\/mm\\/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; dias&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def build_text_row_xml(row_number, cells):
    cells_xml = "".join(
        f'<c t="inlineStr"><is><t>{escape(cell or "")}</t></is></c>' for cell in cells
    )
    return f'<row r="{row_number}">{cells_xml}</row>'


def build_workbook_export(records):
    return build_workbook(
        "".join(
            build_text_row_xml(row_number, cells)
            for row_number, cells in enumerate(build_export_grid(records), 6)
        )
    )


def make_archive_rows(files):
    """Build archive rows from ``{name: content}``, with modification times one day apart in input order."""
    return [
        {"file_name": name, "modified_at": at(day), "content": content}
        for day, (name, content) in enumerate(files.items())
    ]


def make_archive_df(spark, files):
    return make_df(spark, schema.EXPORT_FILES, make_archive_rows(files))


def write_landing_files(folder, files, first_day=0):
    """Write ``{name: content}`` to a landing folder, with modification times one day apart in input order."""
    folder.mkdir(exist_ok=True)
    for day, (name, content) in enumerate(files.items(), first_day):
        (folder / name).write_bytes(content)
        os.utime(folder / name, (at(day).timestamp(),) * 2)
    return str(folder)

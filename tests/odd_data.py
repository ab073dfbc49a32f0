"""Small synthetic test datasets with nulls, ties, duplicates and malformed text."""

import random
from datetime import datetime, timedelta

from tests.support import DESKTOP, LAPTOP, WORKSTATION, at, numbered, write_data_folder

_DESCRIPTIONS = [
    DESKTOP,
    LAPTOP,
    LAPTOP.lower(),
    WORKSTATION,
    "PC : RAM: ALMACENAMIENTO: 1,5TB\nSSD VRAM: 2 GB LAN: SI LAN: SI SUITE OFIMATICA  PRE-INSTALADA : NO",
    "UNIDAD SIN TIPO SIST. MANEJO RAEE",
    *(
        f"PC : PROCESADOR: AMD Z{n} RAM: {n}GB ALMACENAMIENTO: {n} TB UNIDAD M{n} SIST. MANEJO RAEE: SI"
        for n in range(18)
    ),
]
_TEXTS = {
    "framework_code": ["AM-1", "AM-1", "am-1", ""],
    "supplier_name": [
        "ALFA",
        "alfa",
        "ÑU",
        "",
        "😀",
        "～",
        *(f"PROVEEDOR {n}" for n in range(60)),
    ],
    "entity_name": [f"ENTIDAD {n}" for n in range(18)],
    "order_status": [
        "FORMALIZADO",
        "FORMALIZADO",
        "PAGADA",
        "ANULADO",
        "en anulación",
        "",
    ],
    "category": ["COMPUTADORA PORTATIL"] * 4
    + ["ESTACION DE TRABAJO", " estacion de trabajo\t", "IMPRESORA"],
    "product_description": _DESCRIPTIONS,
    "product_brand": [
        "ACME",
        "acme",
        "A.B `C`",
        "spec_processor_sku",
        *(f"MARCA {n}" for n in range(8)),
    ],
    "part_number": ["001", "001", "01", "1"],
    "delivery_department": ["LIMA", "LIMA", "O'HIGGINS", "lima", ""],
}
_TIMESTAMPS = [
    datetime(2023, 1, 31),
    datetime(2023, 12, 31, 23, 59, 59, 5),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
]
_TIMESTAMPS += [datetime(2024, 7, 1), datetime(2024, 7, 1, 0, 0, 1)]
_CLEAN_VALUES = {
    **_TEXTS,
    "supplier_ruc": range(-2, 150),
    "entity_ruc": range(5),
    "published_date": _TIMESTAMPS,
    "accepted_date": [
        timestamp + timedelta(minutes=minutes)
        for timestamp in _TIMESTAMPS
        for minutes in (0, 90)
    ],
    "delivery_quantity": [-1, 0, 1, 2, 30],
    "unit_price_pen": [-5, 0, 50, 100, 100, 100, "100.0001", 200, 201, 49],
    "subtotal_pen": [
        0,
        -2500,
        "0.005",
        100,
        100,
        "9999.9999",
        10_000,
        100_000,
        500_000,
        1_000_000,
    ],
}
_RAW_VALUES = {
    **_TEXTS,
    "supplier_ruc": ["1", "2.000", "S/N"],
    "entity_ruc": ["3,0", "3,5"],
    "entity_name": ["Norte", "NORTE ", "nan", " "],
    "published_date": [
        "31/12/2023 23:59:59",
        "1/7/2024",
        "01/07/2024 0:01",
        "2024-02-30",
        "2024-02-29T10:00",
        "",
    ],
    "accepted_date": ["2/1/2024", "pronto"],
    "delivery_number": ["1", "1,0", "2", "x"],
    "delivery_quantity": ["1", "2,5", "1.000"],
    "unit_price_pen": ["1.000,50", "S/. 20", "-3", "5", "0,00", "0,00001", "?"],
    "subtotal_pen": ["10.000", "0,005", "0", "-7,5", "S/ 1.000.000", "?"],
}

FILTER_SETS = [
    {
        "years": [],
        "quarters": [],
        "departments": [],
        "frameworks": [],
        "categories": [],
        "exclude_cancelled": True,
        "exclude_zero": True,
        **overrides,
    }
    for overrides in (
        {},
        {"exclude_cancelled": False, "exclude_zero": False},
        {
            "years": [2024, 2024, None],
            "quarters": [1, 1, 7, None],
            "exclude_zero": False,
        },
        {"departments": ["O'HIGGINS", "O'HIGGINS", "", None]},
        {
            "frameworks": ["am-1"],
            "categories": ["PC", "COMPUTADORA PORTATIL"],
            "exclude_cancelled": False,
        },
        {"years": [1999]},
        {"departments": [None]},
        {"quarters": [None]},
    )
]


def _rows(rng, choices, count):
    return [
        {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() > 0.12
        }
        for _ in range(count)
    ]


def _generate_batched_rows(rng, choices, count):
    """Generate rows in overlapping batches, skewed so that about a third share one order ID."""
    order_ids = ["HOT"] * 100 + [
        None,
        None,
        "",
        "oc-250",
        "OC-250 ",
        *(f"OC-{n}" for n in range(200, 400)),
    ]
    rows = [
        {
            **row,
            "order_id": rng.choice(order_ids),
            "_source_file": rng.choice(["a.csv", "B.csv", "ñ.csv"]),
            "_extracted_at": at(rng.randrange(6), rng.choice([0, 23])),
            "_pipeline_version": "1.0.0",
        }
        for row in _rows(rng, choices, count)
    ]
    return rows + rows[:40]


def build_edge_case_tables(null_columns=()):
    """Build all tables of a data folder, leaving ``null_columns`` null in every stored order."""
    rng = random.Random(5)
    lineage = {
        "_source_file": ["a.csv", "old.csv", "unknown"],
        "_extracted_at": [at(-9), at(3), at(5, 23), at(99)],
    }
    stored_orders = _rows(
        rng,
        {
            name: values
            for name, values in (_CLEAN_VALUES | lineage).items()
            if name not in null_columns
        },
        300,
    )
    runs = [{"run_id": "run_1", "loaded_at": at(rng.randrange(9))} for _ in range(60)]
    load_log_values = {
        "source_file": ["a.csv", "gone.csv", "unknown"],
        "records_loaded": [0, 5],
        "status": ["success", "error", "Error"],
    }
    quality_flag_values = {
        "total_records": [0, 4, 10, 50],
        "flag_zero_value": [0, 1, 3],
        "flag_future_date": [0],
    }
    return {
        "export_lines": numbered(
            _generate_batched_rows(rng, _RAW_VALUES, 1_200), "line_id"
        ),
        "staged_orders": numbered(
            _generate_batched_rows(rng, _CLEAN_VALUES, 600), "staged_id"
        ),
        "stored_orders": [
            {**row, "order_id": f"OC-{i}" if i else None}
            for i, row in enumerate(stored_orders)
        ],
        "load_log": numbered(
            [run | row for run, row in zip(runs, _rows(rng, load_log_values, 60))], "id"
        ),
        "quality_flags": numbered(
            [run | row for run, row in zip(runs, _rows(rng, quality_flag_values, 60))],
            "id",
        ),
        "filter_sets": numbered(FILTER_SETS, "filter_id"),
    }


def write_edge_case_folder(folder, null_columns=()):
    return write_data_folder(folder, **build_edge_case_tables(null_columns))


def write_empty_folder(folder):
    return write_data_folder(folder, filter_sets=numbered(FILTER_SETS, "filter_id"))

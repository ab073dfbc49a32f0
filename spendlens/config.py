"""Export format constants and business rule configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Recorded in the lineage columns of every extracted row and in the load log.
PIPELINE_VERSION = "1.0.0"

# Maps export headers to column names, in export order.
EXPORT_HEADERS = {
    "Nro": "row_number",
    "Código Acuerdo Marco": "framework_code",
    "Ruc Proveedor": "supplier_ruc",
    "Razón Social Proveedor": "supplier_name",
    "Ruc Entidad": "entity_ruc",
    "Razón Social Entidad": "entity_name",
    "Unidad Ejecutora": "executing_unit",
    "Procedimiento": "procedure",
    "Tipo de Compra": "purchase_type",
    "Orden Electrónica": "order_id",
    "Estado de la Orden Electrónica": "order_status",
    "Fecha Publicación": "published_date",
    "Fecha Aceptación": "accepted_date",
    "Acuerdo Marco": "framework_agreement",
    "Ubigeo Proveedor": "supplier_ubigeo",
    "Catálogo": "catalog",
    "Categoría": "category",
    "Descripción Ficha Producto": "product_description",
    "Marca Ficha Producto": "product_brand",
    "Nro. Parte": "part_number",
    "Nro. Entrega": "delivery_number",
    "Dep. Entrega": "delivery_department",
    "Prov. Entrega": "delivery_province",
    "Dist. Entrega": "delivery_district",
    "Cantidad Entrega": "delivery_quantity",
    "Precio Unitario": "unit_price_pen",
    "Sub Total": "subtotal_pen",
}

# Number of title lines before an export's header. Snapshot files, identified by their prefix, have none.
PREAMBLE_LINES = 5
SNAPSHOT_PREFIX = "snapshot_"

# Strings that spreadsheet and dataframe tools write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Free-text values treated as null after trimming and upper-casing.
BLANK_TEXTS = ("", "NAN", "NONE")

# Substring common to all cancelled order statuses (ANULADO, EN ANULACIÓN, ...).
CANCELLATION_MARKER = "ANUL"

# Order value tiers as (name, minimum subtotal in soles), in ascending order.
VALUE_TIERS = (
    ("micro", 0),
    ("small", 10_000),
    ("medium", 100_000),
    ("large", 500_000),
    ("mega", 1_000_000),
)

# Catalogue categories classified as computers.
COMPUTER_CATEGORIES = (
    "COMPUTADORA DE ESCRITORIO",
    "COMPUTADORA PORTATIL",
    "COMPUTADORA TODO EN UNO",
    "ESTACION DE TRABAJO",
    "ESTACION DE TRABAJO PORTATIL",
)

# Processor brands included in market share reports.
PROCESSOR_BRANDS = ("INTEL", "AMD")

# Field labels in a product description, in their usual order.
SHEET_LABELS = (
    "PROCESADOR",
    "RAM",
    "ALMACENAMIENTO",
    "PANTALLA",
    "LAN",
    "WLAN",
    "BLUETOOTH",
    "USB",
    "VGA",
    "HDMI",
    "SIST. OPER",
    "BATERIA",
    "PESO",
    "UNIDAD OPTICA",
    "CAMARA WEB",
    "TECLADO",
    "MOUSE",
    "SUITE OFIMATICA",
    "G. F",
    "SIST. MANEJO RAEE",
)

# Optional qualifiers allowed between a label and its colon.
LABEL_QUALIFIERS = {"SUITE OFIMATICA": "PRE-INSTALADA"}

# Maps the order table's spec columns to their product description labels.
SPEC_LABELS = {
    "spec_processor": "PROCESADOR",
    "spec_ram": "RAM",
    "spec_storage": "ALMACENAMIENTO",
}


@dataclass(frozen=True)
class BusinessRules:
    """Business rules that can be overridden per deployment.

    ``fallback_tier`` applies to subtotals below the first tier, i.e. negative ones. ``headers`` may
    map several header spellings to the same column.
    """

    headers: Mapping[str, str] = field(default_factory=EXPORT_HEADERS.copy)
    tiers: tuple[tuple[str, int], ...] = VALUE_TIERS
    fallback_tier: str = "mega"
    categories: tuple[str, ...] = COMPUTER_CATEGORIES
    labels: tuple[str, ...] = SHEET_LABELS
    spec_labels: Mapping[str, str] = field(default_factory=SPEC_LABELS.copy)
    processor_brands: tuple[str, ...] = PROCESSOR_BRANDS


DEFAULT_RULES = BusinessRules()

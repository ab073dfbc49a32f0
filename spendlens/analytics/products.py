"""Analyze product description attributes beyond the spec columns. Each distinct description is parsed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, SHEET_LABELS, BusinessRules
from spendlens.functions import sheets
from spendlens.functions.money import ratio
from spendlens.functions.orders import is_active
from spendlens.functions.text import regexp_extract_or_null, remove_accents, upper_case
from spendlens.operators.filters import having
from spendlens.operators.joins import join_lookup
from spendlens.storage import checkpoint

# VRAM is not a standard label, but computers with different VRAM are not equivalent.
_COMPARED_LABELS = (*SHEET_LABELS, "VRAM")

# Generic "computer" prefixes that manufacturers put before the product kind: EQUIPO DE ESCRITORIO is just a desktop.
_GENERIC_NOUN = r"(?U)\A(?:COMPUTADORA?|EQUIPO|PC)\s+(?:DE\s+)?"


def attribute_counts(
    orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count orders per ``label`` and ``value`` parsed from the product description."""
    return (
        orders.groupBy("product_description")
        .count()
        .select(
            F.inline(
                sheets.sheet_fields(upper_case("product_description"), rules.labels)
            ),
            "count",
        )
        .groupBy("label", "value")
        .agg(F.sum("count").alias("order_count"))
    )


def _normalize_configuration(description: Column, fields: Column) -> dict[str, Column]:
    """Return the attributes that define equivalent computers, normalized across manufacturers."""

    def get_field(label: str) -> Column:
        return F.regexp_replace(
            sheets.get_field_value(fields, label), r"(?Us)\s\S+?\s*+:.*", ""
        )

    def normalize_text(text: Column) -> Column:
        return F.nullif(
            F.trim(F.regexp_replace(text, r"(?:\((?:R|TM)\)|[^A-Z0-9])++", " ")),
            F.lit(""),
        )

    def normalize_drive(text: Column) -> Column:
        drive_type = (
            F.when(text.rlike("SSD|NVME"), " SSD")
            .when(text.contains("HDD"), " HDD")
            .otherwise("")
        )
        return F.concat(
            F.round(sheets.gigabytes(text)).try_cast("bigint"), F.lit(" GB"), drive_type
        )

    drives = F.array_sort(
        F.transform(F.split(get_field("ALMACENAMIENTO"), r"(?U)\+\s*"), normalize_drive)
    )
    return {
        "kind": normalize_text(
            F.regexp_replace(
                sheets.extract_product_kind(description), _GENERIC_NOUN, ""
            )
        ),
        "processor": normalize_text(
            F.regexp_replace(get_field("PROCESADOR"), r"(?U)\A(\d++)\s*+X", "$1X ")
        ),
        "ram_gb": sheets.gigabytes(get_field("RAM")),
        "storage": F.nullif(F.array_join(drives, " + "), F.lit("")),
        "vram_gb": sheets.gigabytes(get_field("VRAM")),
        "screen_inches": sheets.parse_sheet_number(
            regexp_extract_or_null(
                get_field("PANTALLA"), r'(\d++(?:[.,]\d++)?)\h*+(?:"|PULG)'
            )
        ),
    }


def group_equivalent_products(orders: DataFrame) -> DataFrame:
    """Return one row per product description and brand, with its group of equivalent computers.

    Descriptions share a group if their normalized kind, processor, RAM, storage, VRAM and screen size
    match. A description missing any of the first four forms its own group (``is_comparable`` is false).
    ``price_index`` is the product's mean unit price divided by its group's, over active orders only.
    Grouping uses a computed key, which avoids pairwise comparisons.
    """
    price = F.when(is_active() & (F.col("unit_price_pen") > 0), F.col("unit_price_pen"))
    configuration = _normalize_configuration(F.col("sheet"), F.col("fields"))
    is_comparable = F.concat("kind", "processor", "ram_gb", "storage").isNotNull()
    group_key = F.when(is_comparable, F.to_json(F.struct(*configuration))).otherwise(
        F.col("product_description")
    )
    products = checkpoint(
        having(orders, "product_description")
        .groupBy("product_description", "product_brand")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(price).alias("price_sum"),
            F.count(price).alias("prices"),
        )
        .withColumn("sheet", remove_accents(upper_case("product_description")))
        .withColumn("fields", sheets.sheet_fields(F.col("sheet"), _COMPARED_LABELS))
        .withColumns(configuration)
        .withColumns({"group_id": F.md5(group_key), "is_comparable": is_comparable})
        .drop("sheet", "fields")
    )
    group_stats = products.groupBy("group_id").agg(
        F.count("*").alias("group_sheets"),
        F.count_distinct("product_brand").alias("group_makers"),
        ratio(F.sum("price_sum"), F.sum("prices")).alias("group_avg_unit_price"),
    )
    avg_price = ratio(F.col("price_sum"), F.col("prices"))
    return join_lookup(products, group_stats, ["group_id"]).select(
        "group_id",
        "is_comparable",
        *configuration,
        "product_brand",
        "product_description",
        "order_count",
        avg_price.alias("avg_unit_price"),
        "group_sheets",
        "group_makers",
        "group_avg_unit_price",
        ratio(avg_price, F.col("group_avg_unit_price")).alias("price_index"),
    )

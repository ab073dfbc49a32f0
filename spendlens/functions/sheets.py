"""Extract attributes from free-text product descriptions (spec sheets).

The format is ``KIND : LABEL: value LABEL: value ... UNIDAD model SIST. MANEJO RAEE: value``.
All functions expect upper-case text. Values are matched word by word, without backtracking, so
the patterns stay fast on very long descriptions and their captures need no trimming.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.config import LABEL_QUALIFIERS, PROCESSOR_BRANDS, SHEET_LABELS
from spendlens.functions.text import regexp_extract_or_null, strip

GIGABYTES_PER_TERABYTE = 1000

# The model name has no label. It follows the word UNIDAD (except in UNIDAD OPTICA, the optical drive)
# and ends at the waste-management field.
_MODEL_START = r"UNIDAD(?!\s++OPTICA)"
_MODEL_END = r"SIST\. MANEJO RAEE"

_PROCESSOR_COUNT = r"(?:\d++\s*+X\s*+)?+"

_SIZE = r"(?U)\A([0-9]++(?:[.,][0-9]++)?)\s*+([GT])B"


def _any_label_pattern(labels: Iterable[str]) -> str:
    def build_label_pattern(label: str) -> str:
        qualifier = LABEL_QUALIFIERS.get(label)
        return re.escape(label) + (
            rf"(?:\s++{re.escape(qualifier)})?" if qualifier else ""
        )

    return f"(?:{'|'.join(map(build_label_pattern, labels))})"


def _next_field_pattern(labels: Iterable[str]) -> str:
    return rf"(?:{_any_label_pattern(labels)}\s*+:|{_MODEL_START}|\z)"


def _single_line_value_pattern(terminator: str) -> str:
    return rf"(\S++(?:[^\S\n]++(?!{terminator})\S++)*+)\s*+{terminator}"


def extract_product_kind(sheet: Column) -> Column:
    """Extract the product kind, i.e. the text before the description's first colon."""
    return regexp_extract_or_null(sheet, r"(?U)\A\s*+(?>(\S[^:\n]*)(?<=\S))\s*+:")


def extract_labelled_value(
    sheet: Column, label: str, labels: Sequence[str] = SHEET_LABELS
) -> Column:
    """Extract the first single-line value after ``label:``.

    The value ends at the next label in ``labels``, the model name or the end of the text.
    No word boundary is required before the label, so ``RAM`` also matches ``VRAM:``. Unknown labels
    remain part of the value, and an empty field captures the following field as its value.
    """
    return regexp_extract_or_null(
        sheet,
        rf"(?U){re.escape(label)}\s*+:\s*+{_single_line_value_pattern(_next_field_pattern(labels))}",
    )


def extract_model_name(sheet: Column) -> Column:
    """Extract the manufacturer's model name; null if its start or end marker is missing."""
    return regexp_extract_or_null(
        sheet, rf"(?U){_MODEL_START}\s++{_single_line_value_pattern(_MODEL_END)}"
    )


def extract_brand_and_sku(
    processor: Column, brands: Sequence[str] = PROCESSOR_BRANDS
) -> tuple[Column, Column]:
    """Split a processor name into brand and SKU, ignoring a count prefix such as ``2 X``.

    Both are null unless the name starts with one of ``brands``.
    """
    pattern = rf"(?Us)\A{_PROCESSOR_COUNT}({'|'.join(map(re.escape, brands))})\s++(.+)"
    return regexp_extract_or_null(processor, pattern, 1), regexp_extract_or_null(
        processor, pattern, 2
    )


def extract_unknown_brand(
    processor: Column, brands: Sequence[str] = PROCESSOR_BRANDS
) -> Column:
    """Extract the first word after any count prefix when :func:`extract_brand_and_sku` finds no brand."""
    return regexp_extract_or_null(
        processor,
        rf"(?U)\A{_PROCESSOR_COUNT}(?!(?:{'|'.join(map(re.escape, brands))})\s++\S)(\S++)",
    )


def extract_unknown_labels(
    sheet: Column, labels: Sequence[str] = SHEET_LABELS
) -> Column:
    """Extract the distinct words that precede a colon, excluding the product kind and known labels."""
    fields_text = F.substr(sheet, F.instr(sheet, ":") + 1)
    label_pattern = (
        rf"(?U)(?<=\s){_any_label_pattern(labels)}\s*+:|(?<![^\s:])([^\s:]++)\s*+:"
    )
    return F.array_except(
        F.regexp_extract_all(fields_text, F.lit(label_pattern), 1), F.array(F.lit(""))
    )


def sheet_fields(sheet: Column, labels: Sequence[str] = SHEET_LABELS) -> Column:
    """Parse a description into distinct ``(label, value)`` pairs, in order of appearance.

    Stricter than :func:`extract_labelled_value`: a label must start a word and empty fields are
    dropped. Values may span multiple lines.
    """
    field_pattern = rf"(?U)(?<!\S){_any_label_pattern(labels)}\s*+:\S*+(?:\s++(?!{_next_field_pattern(labels)})\S++)*+"
    qualifier_pattern = rf"(?:{'|'.join(map(re.escape, LABEL_QUALIFIERS.values()))})"

    def parse_field(text: Column) -> Column:
        label = F.regexp_replace(F.substring_index(text, ":", 1), qualifier_pattern, "")
        value = F.substr(text, F.instr(text, ":") + 1)
        return F.struct(strip(label).alias("label"), strip(value).alias("value"))

    pairs = F.transform(
        F.regexp_extract_all(sheet, F.lit(field_pattern), 0), parse_field
    )
    return F.array_distinct(F.filter(pairs, lambda pair: pair["value"] != ""))


def get_field_value(fields: Column, label: str) -> Column:
    """Return the first value for ``label`` in the output of :func:`sheet_fields`."""
    return F.get(F.filter(fields, lambda pair: pair["label"] == label), 0)["value"]


def parse_sheet_number(text: Column) -> Column:
    """Parse a number from a description as a double, accepting both ``1.5`` and ``1,5``."""
    return F.replace(text, F.lit(","), F.lit(".")).cast("double")


def gigabytes(size: Column) -> Column:
    """Parse the leading capacity of a string such as ``16GB DDR5`` or ``1,5 TB SSD``, in gigabytes."""
    multiplier = F.when(
        F.regexp_extract(size, _SIZE, 2) == "T", GIGABYTES_PER_TERABYTE
    ).otherwise(1)
    return parse_sheet_number(regexp_extract_or_null(size, _SIZE)) * multiplier

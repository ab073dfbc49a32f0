"""Brute-force, pure-Python reference implementation of the business rules, used to verify the Spark code."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from html import unescape

from spendlens import config, schema


def free_text(value):
    value = (value or "").strip().upper()
    return None if value in config.BLANK_TEXTS else value


def local_time(value):
    value = (value or "").strip()
    time_pattern = r"(?P<hour>\d\d?):(?P<minute>\d\d)(:(?P<second>\d\d))?"
    for pattern in (
        rf"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d\d\d\d)( {time_pattern})?",
        rf"(?P<year>\d\d\d\d)-(?P<month>\d\d)-(?P<day>\d\d)([ T]{time_pattern})?",
    ):
        if match := re.fullmatch(pattern, value, re.ASCII):
            try:
                return datetime(
                    **{
                        part: int(digits)
                        for part, digits in match.groupdict("0").items()
                    }
                )
            except ValueError:
                return None
    return None


def _parse_number(value, prefix=""):
    value = "".join((value or "").split()).replace(".", "").removeprefix(prefix)
    return (
        Decimal(value.replace(",", "."))
        if re.fullmatch(r"[+-]?\d+(,\d+)?", value, re.ASCII)
        else None
    )


def amount(value):
    number = _parse_number(value, "S/")
    if number is None:
        return None
    number = number.quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=500))
    return number if abs(number) < 10**14 else None


def whole_number(value):
    number = _parse_number(value)
    return (
        int(number)
        if number is not None and number == int(number) and -(2**63) <= number < 2**63
        else None
    )


def _is_bare_unit(text):
    remainder = text.removeprefix("UNIDAD")
    return remainder != text and not (
        remainder[:1].isspace() and remainder.lstrip().startswith("OPTICA")
    )


def _split_leading_label(text):
    """Return the leading label and the text after its colon, or None if there is no label."""
    prefix, colon, remainder = text.partition(":")
    for label in config.SHEET_LABELS if colon else ():
        suffix = prefix.removeprefix(label)
        is_qualifier = suffix[
            :1
        ].isspace() and suffix.strip() == config.LABEL_QUALIFIERS.get(label)
        if prefix.startswith(label) and (not suffix.strip() or is_qualifier):
            return label, remainder
    return None


def _is_field_boundary(text):
    stripped = text.lstrip()
    return not stripped or (
        stripped != text and (_is_bare_unit(stripped) or _split_leading_label(stripped))
    )


def _shortest_line_prefix(text, is_boundary):
    for length in range(1, len(text.partition("\n")[0]) + 1):
        if is_boundary(text[length:]):
            return text[:length].strip()
    return None


def parse_specs(description):
    normalized = (description or "").strip().upper()
    suffixes = [normalized[start:] for start in range(len(normalized))]

    def find_label_values(label):
        remainders = (
            suffix.removeprefix(label).lstrip()
            for suffix in suffixes
            if suffix.startswith(label)
        )
        return (
            _shortest_line_prefix(remainder[1:].lstrip(), _is_field_boundary)
            for remainder in remainders
            if remainder.startswith(":")
        )

    def is_model_boundary(text):
        return text[:1].isspace() and text.lstrip().startswith("SIST. MANEJO RAEE")

    candidates = {
        name: find_label_values(label) for name, label in config.SPEC_LABELS.items()
    }
    remainders = (
        suffix.removeprefix("UNIDAD") for suffix in suffixes if _is_bare_unit(suffix)
    )
    candidates["spec_model"] = (
        _shortest_line_prefix(remainder.lstrip(), is_model_boundary)
        for remainder in remainders
        if remainder[:1].isspace()
    )
    return {
        "product_category": _shortest_line_prefix(
            normalized, lambda text: text.lstrip().startswith(":")
        ),
        **{
            name: next(filter(None, values), None)
            for name, values in candidates.items()
        },
    }


def parse_description_fields(description):
    fields = []
    for start in range(len(description)):
        if (start == 0 or description[start - 1].isspace()) and (
            label_match := _split_leading_label(description[start:])
        ):
            label, remainder = label_match
            fields.append(
                (
                    label,
                    next(
                        remainder[:end]
                        for end in range(len(remainder) + 1)
                        if _is_field_boundary(remainder[end:])
                    ).strip(),
                )
            )
    return [field for field in dict.fromkeys(fields) if field[1]]


def _read_csv_rows(content, skip_rows):
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    return [
        cells
        for cells in csv.reader(io.StringIO(text, newline="\n").readlines()[skip_rows:])
        if cells
    ]


def _read_workbook_rows(content, skip_rows):
    """Read a sample XLSX workbook, assuming its first sheet is rId1 and style 1 is a date format."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    shared_strings = re.findall(r"<t[^>]*>([^<]*)", parts["sharedStrings.xml"])
    sheet = parts[
        re.search(r'Id="rId1"[^>]*Target="([^"]*)', parts["_rels/workbook.xml.rels"])[1]
    ]
    rows = {}
    for column_ref, row_number, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet, re.DOTALL
    ):
        text = unescape(re.sub("<[^>]*>", "", body))
        if 't="s"' in attributes:
            text = unescape(shared_strings[int(text)])
        elif 's="1"' in attributes:
            text = f"{datetime(1899, 12, 30) + timedelta(seconds=round(Decimal(text) * 86400)):%d/%m/%Y %H:%M:%S}"
        elif "t=" not in attributes:
            text = f"{Decimal(text).normalize():f}".replace(".", ",")
        rows.setdefault(int(row_number), {})[column_ref] = text
    header = rows.get(skip_rows + 1, {})
    return [
        [cells.get(column_ref) for column_ref in header]
        for row_number, cells in rows.items()
        if row_number > skip_rows
    ]


def read_file_rows(file_name, content):
    """Return a file's header and data rows, or None if it cannot be opened."""
    skip_rows = (
        0 if file_name.startswith(config.SNAPSHOT_PREFIX) else config.PREAMBLE_LINES
    )
    try:
        return (
            _read_csv_rows
            if file_name.lower().endswith(".csv")
            else _read_workbook_rows
        )(content, skip_rows)
    except zipfile.BadZipFile:
        return None


def map_header_columns(header):
    names = [config.EXPORT_HEADERS.get(cell.strip(), cell.strip()) for cell in header]
    return {name: names.index(name) for name in schema.SOURCE_COLUMNS if name in names}


def read_file_records(file_name, content):
    """Return a file's records as dicts keyed by the source columns present in its header."""
    header, *records = read_file_rows(file_name, content) or [[]]
    column_indices = map_header_columns(header)
    padded_rows = (cells + [None] * len(header) for cells in records if column_indices)
    return [
        {
            column: None if cells[index] in config.NULL_MARKERS else cells[index]
            for column, index in column_indices.items()
        }
        for cells in padded_rows
    ]


def is_export(file_name):
    return file_name.lower().endswith((".csv", ".xlsx")) and not file_name.startswith(
        config.SNAPSHOT_PREFIX
    )


def extract_rows(files):
    """Return ``_source_file``, ``line_no`` and the 27 source columns for every record."""
    return [
        (file["file_name"], line_no, *map(record.get, schema.SOURCE_COLUMNS))
        for file in files
        for line_no, record in enumerate(
            read_file_records(file["file_name"], file["content"]), 1
        )
    ]


def clean_record(record):
    parsers = {
        **dict.fromkeys(schema.FREE_TEXT_COLUMNS, free_text),
        **dict.fromkeys(schema.DATE_COLUMNS, local_time),
        **dict.fromkeys(schema.AMOUNT_COLUMNS, amount),
        **dict.fromkeys(schema.WHOLE_NUMBER_COLUMNS, whole_number),
    }
    return {
        name: parsers[name](record.get(name)) if name in parsers else record.get(name)
        for name in schema.SOURCE_COLUMNS
    }


def filter_priced_computer_lines(file_name, content):
    """Yield ``(line_no, cleaned_line, has_id_column)`` for each record that passes the price and category filters."""
    for line_no, record in enumerate(read_file_records(file_name, content), 1):
        line = clean_record(record)
        is_priced = "unit_price_pen" not in record or line["unit_price_pen"]
        if is_priced and (
            "category" not in record or line["category"] in config.COMPUTER_CATEGORIES
        ):
            yield line_no, {**line, "_source_file": file_name}, "order_id" in record


def transform_file(file_name, content):
    """Deduplicate a file's filtered lines by order ID, keeping the last, or by all values if it has no ID column."""
    return {
        line["order_id"] if has_id_column else tuple(line.values()): {
            "line_no": line_no,
            **line,
        }
        for line_no, line, has_id_column in filter_priced_computer_lines(
            file_name, content
        )
    }.values()


def load_sequentially(files, stored_ids):
    """Return the orders inserted by loading ``files``, and the loaded and skipped counts per readable export."""
    seen_ids, inserted_orders, audit = set(stored_ids), [], {}
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        file_name = file["file_name"]
        rows = is_export(file_name) and read_file_rows(file_name, file["content"])
        if not rows or not map_header_columns(rows[0]):
            continue
        latest_by_id = {
            line["order_id"]: line
            for _, line, _ in filter_priced_computer_lines(file_name, file["content"])
        }
        new_orders = [
            line for order_id, line in latest_by_id.items() if order_id not in seen_ids
        ]
        audit[file_name] = (len(new_orders), len(latest_by_id) - len(new_orders))
        seen_ids |= set(latest_by_id)
        inserted_orders += new_orders
    return inserted_orders, audit


def edit_distance(source, target):
    costs = range(len(target) + 1)
    for row, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    previous_costs[column] + (source_char != target_char),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def filter_active_orders(orders, *required_columns):
    """Return non-cancelled orders with a non-zero subtotal and no nulls in ``required_columns``."""
    active_orders = (
        row
        for row in orders
        if row["subtotal_pen"] and "ANUL" not in (row["order_status"] or "").upper()
    )
    return [
        row
        for row in active_orders
        if all(row[name] is not None for name in required_columns)
    ]

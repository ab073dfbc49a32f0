"""Tests for column expressions, using explicit cases and randomly generated malformed text."""

import random
import unicodedata
from datetime import datetime, timezone
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from spendlens.config import BusinessRules
from spendlens.functions import dates, money, orders, sheets, text
from spendlens.functions.numbers import NumberFormat, parse_amount, parse_whole_number
from spendlens.operators.enrichment import add_specs
from tests import brute_force
from tests.support import (
    DESKTOP,
    LAPTOP,
    WORKSTATION,
    collect_dicts,
    evaluate,
    make_df,
    collect_tuples,
)

NO_BREAK_SPACE = "\xa0"


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def generate_random_strings(fragments, max_fragments, count=3_000):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_normalize_text_trims_uppercases_and_converts_blanks_to_null(spark):
    cases = {
        f"\t cañete{NO_BREAK_SPACE}\n": "CAÑETE",
        "a  b": "A  B",
        "straße": "STRASSE",
        "nana": "NANA",
    }
    assert_expression_results(
        spark,
        text.normalize_text,
        cases | dict.fromkeys(["nan", " None ", "  ", "", None]),
    )


def test_uppercasing_is_independent_of_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert_expression_results(spark, text.normalize_text, {"piña": "PIÑA"})
    finally:
        locale_class.setDefault(original_locale)


def test_normalize_text_is_idempotent(spark):
    values = generate_random_strings(
        [*text.WHITE_SPACE, *"ñÉß\"'", "nan", "none", "x"], 5
    )
    expected = [brute_force.free_text(value) for value in values]
    assert evaluate(spark, text.normalize_text, values) == expected
    assert evaluate(spark, text.normalize_text, expected) == expected


def test_name_normalization_matches_unicode_nfd(spark):
    names = [f"a{chr(code_point)}-1" for code_point in range(0x20, 0x2200)]
    expected = [
        "".join(
            c
            for c in unicodedata.normalize("NFD", name.upper())
            if c.isascii() and c.isalnum()
        )
        for name in names
    ]
    assert evaluate(spark, text.letters_and_digits, names) == expected


def test_parses_mixed_day_first_and_iso_dates(spark):
    cases = {
        "03/04/2024 09:05:07": datetime(2024, 4, 3, 9, 5, 7),
        " 3/4/2024\t": datetime(2024, 4, 3),
        "3/4/2024 9:05": datetime(2024, 4, 3, 9, 5),
        "2024-04-03T23:59:59": datetime(2024, 4, 3, 23, 59, 59),
        "29/02/2024": datetime(2024, 2, 29),
    }
    invalid_values = [
        "31/02/2024",
        "3/4/24",
        "2024-4-3",
        "3/4/2024T09:05",
        "3/4/2024 24:00",
        "2024-04-03 09:05:07Z",
        "today",
        None,
    ]
    assert_expression_results(
        spark, dates.parse_local_time, cases | dict.fromkeys(invalid_values)
    )


def test_date_parsing_matches_reference_on_random_input(spark):
    rng = random.Random(3)
    parts = ["0", "1", "00", "02", "12", "13", "23", "24", "29", "31", "59", "60", "٣"]
    years = ["0000", "0001", "1582", "1900", "2023", "2024", "9999", "24", "20245"]
    formats = [
        date_format + time_format
        for date_format in ("{0}/{1}/{year}", "{year}-{0}-{1}")
        for time_format in ("", " {2}:{3}", "T{2}:{3}:{4}", " {2}:{3}:{4}", " {2}")
    ]
    values = [
        rng.choice(formats).format(*rng.choices(parts, k=5), year=rng.choice(years))
        for _ in range(10_000)
    ]
    assert evaluate(spark, dates.parse_local_time, values) == [
        brute_force.local_time(value) for value in values
    ]


def test_timestamps_are_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert_expression_results(
        spark, dates.parse_local_time, {"10/03/2024 02:30": dst_gap_time}
    )
    assert_expression_results(
        spark,
        dates.year_month,
        {datetime(2024, 3, 1): "2024-03", datetime(987, 1, 1): "0987-01", None: None},
        "timestamp_ntz",
    )
    utc_time = datetime(2024, 11, 3, 5, 30, 0, 7)
    assert_expression_results(
        spark,
        dates.utc_clock,
        {utc_time.replace(tzinfo=timezone.utc): utc_time},
        "timestamp",
    )


def test_parse_amount_preserves_decimals_alongside_invalid_values(spark):
    cases = {
        "1.234,56": Decimal("1234.56"),
        "S/. 1.234,56": Decimal("1234.56"),
        f"S/{NO_BREAK_SPACE}-2.500,00": -2500,
        "1.234": 1234,
        "0,00005": Decimal("0.0001"),
        "-0,00005": Decimal("-0.0001"),
        "99999999999999,99994": Decimal("99999999999999.9999"),
    }
    assert_expression_results(
        spark,
        parse_amount,
        cases
        | dict.fromkeys(
            ["abc", "1e3", "5,", ",5", "-S/5", "99999999999999,99995", "", None]
        ),
    )


def test_parse_whole_number_rejects_fractions_and_overflow(spark):
    cases = {"3": 3, "3,0": 3, "1.200": 1200, "+007": 7, str(-(2**63)): -(2**63)}
    assert_expression_results(
        spark,
        parse_whole_number,
        cases | dict.fromkeys(["2,5", "x", "S/3", str(2**63), None]),
    )


def test_number_parsing_matches_reference_on_random_input(spark):
    values = generate_random_strings(
        [*"00159.,,+- \n٣", NO_BREAK_SPACE, "S/", "0" * 41, "9" * 13], 6, count=10_000
    )
    assert evaluate(spark, parse_amount, values) == [
        brute_force.amount(value) for value in values
    ]
    assert evaluate(spark, parse_whole_number, values) == [
        brute_force.whole_number(value) for value in values
    ]


def test_decimal_point_format_does_not_treat_point_as_thousands_separator(spark):
    amounts = {
        "1234.5": Decimal("1234.5"),
        " 1.234 ": Decimal("1.234"),
        "1,5": None,
        "1 000": None,
        "S/5": None,
    }
    assert_expression_results(
        spark, partial(parse_amount, notation=NumberFormat.DECIMAL_POINT), amounts
    )
    assert_expression_results(
        spark,
        partial(parse_whole_number, notation=NumberFormat.DECIMAL_POINT),
        {"3.0": 3, "2.5": None, "3.": None},
    )


def test_tier_lower_bounds_are_inclusive_and_negatives_use_fallback(spark):
    cases = {
        0: "micro",
        9999.99: "micro",
        10_000: "small",
        100_000: "medium",
        500_000: "large",
        1_000_000: "mega",
    }
    assert_expression_results(
        spark, orders.value_tier, cases | {-1: "mega", None: None}, "decimal(18,4)"
    )
    rules = BusinessRules(tiers=(("low", 0), ("high", 5)), fallback_tier="refund")
    assert_expression_results(
        spark,
        partial(orders.value_tier, rules=rules),
        {-1: "refund", 4: "low", 5: "high"},
        "decimal(18,4)",
    )


def test_is_cancelled_is_case_insensitive_and_null_safe(spark):
    assert_expression_results(
        spark,
        orders.is_cancelled,
        {"Anulado": True, "orden anulada": True, "Formalizado": False, None: False},
    )


def test_rounded_quotient_avoids_double_rounding(spark):
    count = 10**9
    below_rounding_threshold = Decimal("0.005") * count - Decimal("0.0001")
    cases = {
        below_rounding_threshold: 0,
        Decimal("0.005") * count: Decimal("0.01"),
        Decimal("-0.005") * count: Decimal("-0.01"),
    }
    assert_expression_results(
        spark,
        lambda amount: money.rounded_quotient(amount, F.lit(count), 2),
        cases,
        "decimal(28,4)",
    )
    assert_expression_results(
        spark,
        lambda amount: money.rounded_quotient(amount, F.lit(0), 2),
        {1: None},
        "decimal(28,4)",
    )


def test_formats_currency_and_quarter_labels(spark):
    assert_expression_results(
        spark,
        money.format_soles,
        {1234.4: "S/. 1,234", 2.5: "S/. 2", None: None},
        "decimal(18,4)",
    )
    assert_expression_results(spark, dates.quarter_label, {3: "Q3", None: None}, "int")


@pytest.mark.parametrize(
    "description, expected",
    [
        (
            DESKTOP,
            (
                "INTEL CORE I5-13400",
                "INTEL",
                "CORE I5-13400",
                "16 GB DDR5",
                "1 TB SSD",
                "ACME TORRE 500",
            ),
        ),
        (
            LAPTOP.lower(),
            (
                "AMD RYZEN 5 7530U",
                "AMD",
                "RYZEN 5 7530U",
                "8 GB DDR4",
                "512 GB SSD",
                "ORBIT AIR 14",
            ),
        ),
        (
            WORKSTATION,
            (
                "2 X INTEL XEON SILVER 4410Y",
                "INTEL",
                "XEON SILVER 4410Y",
                "64 GB",
                None,
                None,
            ),
        ),
        (
            "PC : PROCESADOR: ZETA Z3 RAM: 8 GB UNIDAD ZETA BOOK",
            ("ZETA Z3", None, None, "8 GB", None, None),
        ),
        (
            "PC : PROCESADOR: AMD E9 VRAM: 8 GB RAM: 32 GB",
            ("AMD E9 VRAM: 8 GB", "AMD", "E9 VRAM: 8 GB", "8 GB", None, None),
        ),
        (
            "PC : RAM: ALMACENAMIENTO: 1 TB",
            (None, None, None, "ALMACENAMIENTO: 1 TB", "1 TB", None),
        ),
        (
            "PC : PROCESADOR: AMD® E9 RAM: 8\nGB RAM: 4 GB",
            ("AMD® E9", None, None, "4 GB", None, None),
        ),
        (
            "PROCESADOR:2XINTEL  A  B",
            ("2XINTEL  A  B", "INTEL", "A  B", None, None, None),
        ),
        ("SIN FICHA", (None,) * 6),
        (None, (None,) * 6),
    ],
)
def test_extracts_specs_from_typical_and_malformed_descriptions(
    spark, description, expected
):
    specs_df = add_specs(make_df(spark, "product_description string", [(description,)]))
    spec_names = (
        "processor",
        "processor_brand",
        "processor_sku",
        "ram",
        "storage",
        "model",
    )
    assert collect_tuples(specs_df, *(f"spec_{name}" for name in spec_names)) == [
        expected
    ]


SPEC_SHEET_FRAGMENTS = [
    *"    ::\n\r",
    *[
        NO_BREAK_SPACE,
        "x",
        "ñ",
        "V",
        "RAM",
        " RAM:",
        "procesador :",
        " ALMACENAMIENTO: ",
        " WLAN:",
        " G. F:",
        " GX F:",
    ],
    *[
        "UNIDAD",
        " UNIDAD ",
        "OPTICA",
        " UNIDAD OPTICA:",
        " SIST. MANEJO RAEE",
        " SUITE OFIMATICA",
        " PRE-INSTALADA:",
    ],
]


def test_spec_extraction_matches_reference_on_random_input(spark):
    descriptions_df = make_df(
        spark,
        "product_description string",
        zip(generate_random_strings(SPEC_SHEET_FRAGMENTS, 14)),
    )
    for row in collect_dicts(add_specs(descriptions_df)):
        expected = brute_force.parse_specs(row["product_description"])
        assert {name: row[name] for name in expected} == expected, row[
            "product_description"
        ]


def test_field_extraction_matches_reference_on_random_input(spark):
    values = [
        value.upper() for value in generate_random_strings(SPEC_SHEET_FRAGMENTS, 14)
    ]
    for description, fields in zip(
        values, evaluate(spark, sheets.sheet_fields, values)
    ):
        assert [
            (field["label"], field["value"]) for field in fields
        ] == brute_force.parse_description_fields(description), description


def test_long_descriptions_are_not_truncated(spark):
    long_value = "DATO " * 50_000 + " " * 50_000 + "FIN"
    description = (
        f"PC : RAM: {long_value} PROCESADOR: AMD Z UNIDAD M1 SIST. MANEJO RAEE: SI"
    )
    specs_df = add_specs(make_df(spark, "product_description string", [(description,)]))
    assert collect_tuples(specs_df, "spec_ram", "spec_processor_sku", "spec_model") == [
        (long_value, "Z", "M1")
    ]
    assert len(evaluate(spark, sheets.sheet_fields, [description])[0]) == 3


def test_converts_capacities_to_gigabytes(spark):
    cases = {
        "16GB DDR5": 16,
        "1,5 TB SSD": 1500,
        "1.5TB + 1 TB": 1500,
        f"8{NO_BREAK_SPACE}GB": 8,
    }
    assert_expression_results(
        spark, sheets.gigabytes, cases | dict.fromkeys(["SSD 1 TB", "512 MB", None])
    )

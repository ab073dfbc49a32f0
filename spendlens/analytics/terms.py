"""Detect categories, processor brands and description labels missing from the transform's business rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.functions import sheets
from spendlens.operators.cleaning import clean
from spendlens.operators.dedup import get_position_column
from spendlens.operators.filters import filter_outcome


def find_unknown_terms(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each ``kind`` and ``term`` missing from ``rules``, with its line count, date range and an example line.

    Categories come from all extracted lines; processor brands and description labels from those that pass the row
    filters. Lines are pre-aggregated by category and description to avoid parsing the same text repeatedly.
    """
    description = F.col("product_description")
    category = F.col("category")
    distinct_texts = lines.groupBy(
        category,
        F.when(filter_outcome(lines, rules) == "kept", description).alias(
            "product_description"
        ),
    ).agg(
        F.count("*").alias("line_count"),
        F.min("_extracted_at").alias("first_seen"),
        F.max("_extracted_at").alias("last_seen"),
        F.min(get_position_column(lines)).alias("example_line_id"),
    )
    processor = sheets.extract_labelled_value(
        description, rules.spec_labels["spec_processor"], rules.labels
    )
    terms = F.concat(
        _tag_terms(
            "category", F.array(F.when(~category.isin(*rules.categories), category))
        ),
        _tag_terms(
            "processor_brand",
            F.array(sheets.extract_unknown_brand(processor, rules.processor_brands)),
        ),
        _tag_terms(
            "label",
            sheets.extract_unknown_labels(
                F.coalesce(description, F.lit("")), rules.labels
            ),
        ),
    )
    aggregations = {
        "line_count": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
        "example_line_id": F.min,
    }
    return (
        clean(distinct_texts)
        .select(F.inline_outer(terms), *aggregations)
        .filter(F.col("term").isNotNull())
        .groupBy("kind", "term")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
    )


def _tag_terms(kind: str, terms: Column) -> Column:
    return F.transform(
        terms, lambda term: F.struct(F.lit(kind).alias("kind"), term.alias("term"))
    )

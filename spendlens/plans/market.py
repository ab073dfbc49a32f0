"""Market analysis queries on orders: trends, products, prices and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.analytics import buyers, prices, products, suppliers, trends
from spendlens.plans.data_folder import read_orders


def monthly_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year spend growth per department."""
    return trends.monthly_growth(read_orders(spark, data_dir))


def processor_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each processor brand's share of units per computer category and quarter."""
    return trends.processor_share_trend(read_orders(spark, data_dir, specs=True))


def hardware_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the memory and storage purchased per category and year, in gigabytes per computer."""
    return trends.capacity_trend(read_orders(spark, data_dir, specs=True))


def approx_party_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct supplier and buyer counts per month, per year and overall."""
    return trends.estimated_party_counts(read_orders(spark, data_dir))


def description_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by labelled attribute and value in the product descriptions."""
    return products.attribute_counts(read_orders(spark, data_dir))


def match_equivalent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the descriptions of equivalent computers and compare each product's price with its group's."""
    return products.group_equivalent_products(read_orders(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quantiles per computer category and year."""
    return prices.estimated_price_range(read_orders(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced at over twice, or under half, the median for the same product."""
    return prices.price_outliers(read_orders(spark, data_dir))


def unit_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index over products bought in consecutive months, and the product mix effect."""
    return prices.price_index(read_orders(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration per department and year."""
    return suppliers.market_concentration(read_orders(spark, data_dir))


def acceptance_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order acceptance lead times per supplier and count invalid date pairs."""
    return suppliers.acceptance_lead_times(read_orders(spark, data_dir))


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier tax IDs linked by shared names, so that one firm's spend is not split."""
    return suppliers.resolve_supplier_identities(read_orders(spark, data_dir))


def trading_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each supplier and buyer in the spend graph."""
    return suppliers.spend_pagerank(read_orders(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of supplier names that are likely spelling variants for the same firm."""
    return suppliers.find_similar_names(read_orders(spark, data_dir))


def supplier_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each buyer's spend that goes to its top supplier."""
    return buyers.supplier_dependence(read_orders(spark, data_dir))


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a buyer's small orders with one supplier sum to the medium value tier or above."""
    return buyers.find_split_purchases(read_orders(spark, data_dir))

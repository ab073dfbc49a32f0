"""Analytical queries over orders. Each takes DataFrames and returns a DataFrame.

``orders`` always means enriched orders, such as the warehouse's order table, and ``view`` means those
orders filtered by a dashboard selection. Every ranking breaks ties on its keys.
"""

"""The order table, its two audit tables, and the logic that loads them."""

"""Models trained on order data. All are deterministic: the same input gives the same output."""

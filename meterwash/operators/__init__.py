"""DataFrame transformations: cleaning steps, data quality checks and their shared skew-safe utilities."""

"""Data quality checks on a shop's source files, field values, keys and arrival times."""

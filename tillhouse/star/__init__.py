"""The star schema: three dimensions, the sales fact table, daily aggregates, and end-of-run data quality assertions."""

"""DataFrame operators: validation, de-duplication, enrichment, rollups and reports."""

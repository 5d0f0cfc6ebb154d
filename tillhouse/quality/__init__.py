"""Data quality: row-level rules, quarantine, grading against thresholds, and the quality gate before history merges."""

"""Models trained on the stored filings to fill in missing data and prioritize manual review."""

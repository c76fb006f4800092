"""Data quality audits for the export, the marts and past job runs."""

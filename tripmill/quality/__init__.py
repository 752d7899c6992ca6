"""Data quality checks and audits for landed files, raw deliveries and loaded tables."""

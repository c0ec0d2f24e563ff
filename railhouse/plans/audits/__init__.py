"""Data quality audits of source deliveries and load results."""

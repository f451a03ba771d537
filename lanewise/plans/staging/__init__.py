"""Ingestion of raw shipment records into staging, and data quality checks on them."""

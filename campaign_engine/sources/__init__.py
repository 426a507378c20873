"""Readers and writers for warehouse tables, CSV files, saved models and upserted tables."""

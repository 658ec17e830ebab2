"""Prescription-claims analytics on Spark: ingest CSVs, predict next year's top brand spenders."""

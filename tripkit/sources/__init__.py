"""Schemas, table readers, file formats and the curated store."""

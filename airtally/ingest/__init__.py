"""Ingest device messages into the measurement store and parse them into numeric readings."""

"""Writes into the Spark catalog: create, replace, append, guarded and per-day writes."""

"""Readers for warehouse tables, landed files, databases and text."""

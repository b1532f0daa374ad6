"""Readers, writers and supported file formats."""

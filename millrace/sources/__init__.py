"""Readers for raw feeds, standalone files and landed downloads."""

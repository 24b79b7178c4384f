"""Locating the input tables inside a folder of Parquet tables."""

from __future__ import annotations


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (stored as ``<name>.parquet``) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"

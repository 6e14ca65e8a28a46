"""Schemas and readers for the purchase log and its dimensions, and versioned tables."""

from tillroll.sources.tables import (
    ENROLMENTS_SCHEMA,
    MEMBERS_SCHEMA,
    MENU_SCHEMA,
    MENU_UPDATES_SCHEMA,
    PURCHASE_UPLOADS_SCHEMA,
    PURCHASES_SCHEMA,
    Tables,
    load_tables,
    read_table,
)
from tillroll.sources.versioned import current_version, read_current, write_version

__all__ = [
    "ENROLMENTS_SCHEMA",
    "MEMBERS_SCHEMA",
    "MENU_SCHEMA",
    "MENU_UPDATES_SCHEMA",
    "PURCHASE_UPLOADS_SCHEMA",
    "PURCHASES_SCHEMA",
    "Tables",
    "current_version",
    "load_tables",
    "read_current",
    "read_table",
    "write_version",
]

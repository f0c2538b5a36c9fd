"""Declared schemas and readers for the hit log and the two client dimensions."""

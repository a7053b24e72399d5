"""Typed scans of the marketplace tables, the SQL warehouse and raw review exports."""

"""Lineage analysis for the items in a data catalog."""

"""Transformations from raw Bronze data to conformed Silver tables and Gold business tables."""

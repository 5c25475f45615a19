"""Readers for the loan tables and delivered text, and writers for derived tables."""

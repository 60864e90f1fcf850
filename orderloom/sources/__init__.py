"""Readers for the raw archives and the landed metadata tables."""

"""Explicit schemas and readers for the input tables and the page files in the landing area."""

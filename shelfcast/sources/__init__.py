"""Readers for the retail source tables and storage for job outputs."""

"""Readers for the lender's source tables and writers for job outputs."""

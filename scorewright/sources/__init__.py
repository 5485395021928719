"""Readers for the survey tables and writers for the reports."""

"""Readers for the raw tables, feeds and log formats."""

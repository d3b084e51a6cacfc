"""Readers for trip tables, landed CSV pages, the live feed and remote sources."""

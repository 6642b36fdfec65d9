"""Readers for daily files, raw feed lines and stage tables, and the corresponding CSV writers."""

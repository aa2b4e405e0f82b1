"""Readers for landed logs, tables and files."""

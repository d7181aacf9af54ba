"""Readers, writers and storage layouts for the tables that jobs maintain."""

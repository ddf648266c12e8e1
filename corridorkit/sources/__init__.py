"""Readers and writers for the workload's tables and files."""

"""Readers and writers for raw line tables and the stored trips table."""

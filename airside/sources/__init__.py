"""Readers for landed tables and documents, and writers for the warehouse."""

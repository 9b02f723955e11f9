"""Readers for input tables and files, and writers for file system and database outputs."""

"""Readers for the project's input tables and writers for its outputs."""

"""Readers for the raw tables and folders, the point generator, and text sinks."""

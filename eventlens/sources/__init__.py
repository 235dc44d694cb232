"""Readers for the event tables, text-line parsers and result sinks."""

"""Readers and writers for typed tables, delimited text, spreadsheets and versioned outputs."""

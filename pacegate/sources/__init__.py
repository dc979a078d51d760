"""Schema definitions and readers for tables, CSV files, JSON messages and topics."""

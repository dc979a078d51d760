"""The violation store: daily records, maintenance, lookups and the change feed."""

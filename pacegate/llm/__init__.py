"""Text preparation for language-model training: filtering, deduplication, formatting and packing.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""

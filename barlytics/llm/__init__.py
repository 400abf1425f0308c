"""Corpus preparation for language models: deduplication, filtering, extraction, mixing and tokenisation.

Each module holds one DataFrame operator; ``jobs`` applies them to a folder of
corpus tables.
"""

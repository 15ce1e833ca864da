"""Preparing text for language-model training: cleaning, deduplication, scans and formats.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a data folder.
"""

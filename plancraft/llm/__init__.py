"""Preparation of text for language-model training: cleaning, deduplication, mixing and tokenizing.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of tables.
"""

"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``corpus`` applies them
with production settings to a folder of stored tables.
"""

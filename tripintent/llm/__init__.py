"""Preparing text corpora for language-model training: cleaning, de-duplication, tokens and packing.

Nothing else in the library imports this subpackage.
"""

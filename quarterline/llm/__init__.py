"""Preparing text corpora for language-model training.

Every module holds one operator; ``jobs`` has an entry point for each that
runs it over the tables of a folder.  Nothing outside this package imports it.
"""

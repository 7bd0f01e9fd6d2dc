"""Preparing text corpora for language-model training: cleaning, deduplication, tokenizing, archives.

Each module holds one operator with a general interface (columns by name) and
the job that applies it to the ``documents`` or ``pages`` table of a folder.
"""

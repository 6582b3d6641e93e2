"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to the corpus tables under a folder.
"""

"""Preparation of text and vector corpora for training language models.

One module per operator; ``jobs`` applies them to a folder of tables. Nothing
outside this package imports it.
"""

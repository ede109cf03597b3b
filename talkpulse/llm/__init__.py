"""Preparation of training data for language models.

Every module holds one operator over plain DataFrames; ``queries`` holds the
jobs that apply them to the tables of a corpus folder.
"""

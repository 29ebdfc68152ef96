"""Preparation of training text: scoring, deduplication, mixing, tokenising and search.

Each module holds one operator on DataFrames; ``queries`` applies the
operators to the tables of a data folder.
"""

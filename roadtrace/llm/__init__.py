"""Preparation of text corpora for training: cleaning, deduplication, mixing, sharding and encoding.

Every operator is a function from DataFrame to DataFrame with its own
keyword parameters.  ``jobs`` applies the operators to whole tables.
"""

"""Operators for preparing text corpora: cleaning, de-duplication, mixing, sharding and search."""

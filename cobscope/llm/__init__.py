"""Operators for preparing text corpora: de-duplication, quality, tokenizing, packing, search and sharding."""

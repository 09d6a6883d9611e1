"""Prepare text corpora for training language models: clean, deduplicate, mix and shard them."""

"""Preparing text for training language models: scoring, filtering, deduplication,
mixing, tokenizing, sharding, archiving and vector search, each as a Spark job."""

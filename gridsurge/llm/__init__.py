"""Operators for preparing language-model training data: formatting, filtering,
scoring, sharding, packing and searching whole corpora on Spark."""

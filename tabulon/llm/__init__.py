"""Preparing text collections for language-model training.

Language identification, near-duplicate detection, personal data, quality
rules, source mixing, tokenising, language-model scoring, sharding, URL rules
and near-duplicate vectors.  Every operator takes and returns DataFrames.
"""

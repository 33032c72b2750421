"""Operators that prepare text corpora for language-model training: scans, dedup, scoring, tokenising, sharding.

Every operator takes a DataFrame with an id column and a text column (named by
arguments), treats a null text as empty, and returns either its own narrow result
or the kept input rows with their columns unchanged.
"""

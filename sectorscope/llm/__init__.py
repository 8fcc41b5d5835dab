"""Preparation of text corpora for language-model training, built on Spark DataFrames."""

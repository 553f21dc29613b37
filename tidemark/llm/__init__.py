"""Preparation of text corpora for language-model training: filtering, de-duplication,
mixing, tokenizing and archiving, each operator a function from DataFrame to DataFrame."""

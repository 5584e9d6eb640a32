"""Operators for building language-model training corpora: packing, near-duplicates, search, decontamination,
toxicity, language identification, URL filtering and main-text extraction.
"""

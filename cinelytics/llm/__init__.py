"""Preparing text corpora for language-model training: de-duplication, filtering, counting, packing."""

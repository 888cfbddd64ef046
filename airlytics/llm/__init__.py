"""Preparation of text corpora for training language models: filtering, de-duplication,
decontamination, tokenizing, search, archiving and sharding.

Operators take and return DataFrames. The job at the end of each module applies its operator
to one table of a corpus folder (`documents`, `pages`, `embeddings`, `benchmark`, `labels`).
"""

"""Preparation of text corpora for training language models, at any size.

Every operator takes and returns DataFrames. Numeric work inside tasks is
vectorised over Arrow batches with numpy; nothing that grows with the corpus
passes through the driver.
"""

"""Preparation of text corpora for training language models.

Each module holds one operator over Spark DataFrames: language
identification, duplicate removal for documents, lines and embeddings,
benchmark decontamination, secret and personal-data scans, web-page text
extraction, byte-level tokenisation, a token file format, embedding whitening,
the tree of shared conversation beginnings and n-gram language-model scores.
``queries`` applies them to the standard tables of a data folder.
"""

"""Preparation of text corpora for training language models.

Every module holds one operator: plain functions of DataFrames with a
``documents`` table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)
in the centre, and a job of ``(spark, folder)`` that applies it with the
settings used in production.
"""

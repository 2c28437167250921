"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
:mod:`waybill.llm.queries` applies them to whole tables.
"""

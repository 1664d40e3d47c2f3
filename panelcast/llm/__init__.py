"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. :mod:`panelcast.llm.queries` applies each
operator to a directory of tables, and :mod:`panelcast.llm.stages` defines the stages of the corpus
build pipeline.
"""

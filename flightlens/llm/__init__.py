"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to whole tables with production parameters.
"""

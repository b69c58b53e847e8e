"""Training-data operators over large document, page, conversation and vector tables.

Each module holds one operator with a general interface (``DataFrame`` in,
``DataFrame`` out) and a thin job ``job(spark, data_dir)`` that applies it to
a whole table with production parameters.
"""

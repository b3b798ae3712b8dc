"""The data work, as functions from DataFrames to DataFrames.

``sales`` (reports), ``catalog`` (views, lookups, next market), ``search``,
``carts``, ``checkout``, ``changes`` (catalog change requests), ``quality``
(integrity checks), ``loading`` (core tables and order feeds), ``forecast``
(demand model and restock flags) and ``synth`` (seeded order history).
Each module also holds the DuckDB reference SQL of its queries.
"""

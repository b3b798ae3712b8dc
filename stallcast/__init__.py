"""stallcast: Spark jobs for a local produce market's online shop.

The package turns the shop's raw tables (shoppers, merchants, market days,
products, orders, web sessions, cart events, catalog changes, bulk order
feeds and search logs) into sales reports, catalog search results, carts and
checkouts, validated loads and a per-product demand forecast with restock
flags.  Every operator is a function from DataFrames to DataFrames, so the
same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   -- table schemas, typed reads and snapshot writes
* ``functions`` -- column-level helpers (money parsing, LIKE patterns, ids,
  seeded draws, as-of lookups)
* ``operators`` -- the data work: reports, catalog, carts, checkout,
  catalog changes, integrity checks, loading, forecasting, synthesis
* ``plans``     -- jobs that read a table folder, run operators and write
  their outputs
* ``streaming`` -- Structured Streaming versions of the stateful jobs
"""

__version__ = "0.1.0"

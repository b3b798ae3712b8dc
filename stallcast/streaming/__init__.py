"""Structured Streaming jobs: carts (stateful, applyInPandasWithState),
catalog changes, order feeds, demand model refresh and checkout
(foreachBatch with outputs written once per batch id)."""

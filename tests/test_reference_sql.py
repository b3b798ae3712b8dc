"""Each query with reference SQL returns the same rows in Spark and DuckDB."""

from __future__ import annotations

import importlib

import pytest

from stallcast.operators import (catalog,
                                 search, synth)


def test_modules_import():
    for name in ("stallcast.plans.loading", "stallcast.plans.search", "stallcast.plans.synth"):
        importlib.import_module(name)

"""Tests of the stallcast jobs."""

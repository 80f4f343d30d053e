"""Tests for airside.sources."""

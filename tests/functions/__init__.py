"""Tests for airside.functions."""

"""Tests for airside.operators."""

"""Tests for airside.plans."""

"""Tests for airside.streaming."""

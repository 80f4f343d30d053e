"""Tests for the corpus operators. All text, including credentials and insults, is synthetic."""

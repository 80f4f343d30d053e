"""Tests for the library. Sample tables are read from ``$TEST_DATA_DIR``."""

"""Generic DataFrame transformations, with no airport-specific logic or table writes."""

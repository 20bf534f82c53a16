"""End-to-end conversions, their reports and map layers, and data checks."""

"""Column expressions: geometry, time, JSON and feed helpers."""

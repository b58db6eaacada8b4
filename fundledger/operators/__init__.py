"""Distributed building blocks: skew-safe pairing and numbering, duplicates,
sketches and graph components."""

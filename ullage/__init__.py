"""Storage-tank sensor analytics on Spark: from historian samples to filling and draining events."""

__version__ = "0.1.0"

"""Whole loads over a warehouse: each writes its tables in an order that makes a retry safe."""

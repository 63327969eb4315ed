"""Layered retail analytics on Spark: from periodic shop snapshots to reports and models."""

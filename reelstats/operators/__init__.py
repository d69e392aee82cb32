"""Reusable table operators: ranking, aggregation, numbering, graphs and similarity."""

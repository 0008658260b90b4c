"""Warehouse jobs: silver cleansing, gold star schema, reports, loads and merges."""

"""Warehouse jobs: silver cleansing, the star schema, analytics and reports."""

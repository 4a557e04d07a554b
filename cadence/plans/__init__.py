"""Warehouse layers, revenue measures, quality checks and analytics as DataFrame plans.

Every function takes DataFrames and parameters and returns a lazy DataFrame; nothing
is collected. ``cadence.plans.warehouse.Warehouse`` wires the layers together.
"""

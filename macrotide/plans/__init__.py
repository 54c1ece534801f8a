"""Warehouse tables defined as lazy DataFrame transformations."""

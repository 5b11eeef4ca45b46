"""Readers and writers for the price feed, raw feed files, warehouse tables and exports."""

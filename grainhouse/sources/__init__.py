"""Readers for raw sources, and readers and writers for warehouse tables."""

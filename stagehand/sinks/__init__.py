"""Sinks: staging tables and report documents."""

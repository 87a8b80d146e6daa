"""Reusable DataFrame operators: profiles, rules, merges, keys, graphs, sketches."""

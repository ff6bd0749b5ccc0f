"""The modelled layer: dimensions, facts, and the mart with one row per case."""

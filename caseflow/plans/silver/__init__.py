"""Silver layer: typed cases, their movements, and the legal events classified from those movements."""

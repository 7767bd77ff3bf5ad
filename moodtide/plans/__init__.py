"""The store of layers, its upkeep, the stage jobs, and the per-table jobs."""

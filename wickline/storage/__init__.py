"""Storage layer: shared scratch space, tables with atomic commits and CSV exports."""

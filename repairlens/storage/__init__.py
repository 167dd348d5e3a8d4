"""Output storage: shared scratch space and atomically replaced directories."""

"""Runtime utilities: session setup, concurrent actions, shared scratch space and size-based tuning."""

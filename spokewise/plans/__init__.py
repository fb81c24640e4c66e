"""Analysis jobs over the canonical trips table, one module per subject."""

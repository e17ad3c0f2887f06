"""Column-level helpers: text normalisation, time arithmetic, check digits, measures."""

"""Column-level functions: text rules, hashing, cleaning, geometry, arrays."""

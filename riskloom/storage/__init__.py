"""Storage layer: scratch space, versioned output directories and the tables built on them."""

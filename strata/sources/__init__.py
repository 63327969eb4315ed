"""Storage access for input datasets, the landing zone, versioned tables and scratch space."""

"""Column expressions for arithmetic, months, statistical moments, map projections and hexagonal grids."""

"""Column expressions for postcodes, numbers, coordinates and geometry."""

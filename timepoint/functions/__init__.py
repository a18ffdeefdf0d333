"""Column expressions for time, geometry and display labels."""

"""Column expressions shared by the operators: geometry, projections, time."""

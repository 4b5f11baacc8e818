"""Column expressions: local days, wall clocks, durations, labels and JSON meta."""

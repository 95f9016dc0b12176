"""Column expressions for UTC timestamps, exact ratios, health scores and log message field extraction."""

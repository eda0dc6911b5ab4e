"""Column expressions built from Spark built-ins: units, geometry, time, JSON tokens and labels."""

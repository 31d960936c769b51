"""Column expressions shared by the operators (keys, dates, periods, delays)."""

"""Time series operators. Each first reduces a series to one row per date, so the date range bounds group size."""

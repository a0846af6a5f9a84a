"""Models trained on the hourly tables: load shapes, forecasts and early warnings."""

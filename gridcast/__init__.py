"""gridcast: Spark DataFrame operators for half-hourly forecast-versus-actual grid data.

The library turns raw, revised publications of power forecasts and outturn into
clean, aligned series; profiles and tests the forecast error; derives lag and
rolling features; selects features; and fits linear corrections of the published
forecast for many (series, area) pairs at once.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

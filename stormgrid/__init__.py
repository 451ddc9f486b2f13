"""County-by-day power-outage, weather and storm analytics on Spark.

The package turns raw 15-minute outage readings, daily weather observations and storm
event records into aligned county-by-day tables and answers questions about outage
frequency, duration, severity and seasonality. Every operator is a function from
DataFrames to a DataFrame, so plans stay lazy until a result is written or collected.
"""

__version__ = "0.1.0"

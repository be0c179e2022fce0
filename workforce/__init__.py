"""Workforce analytics on Spark.

Composable DataFrame jobs over an HR data set: salary benchmarks and pay gaps,
a live employee view, review trends and streaks, attrition features and models,
integrity checks and loads, and the small tables behind the dashboards.
"""

__version__ = "0.1.0"

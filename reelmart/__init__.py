"""A movie-catalogue warehouse on Spark: batch loads, maintenance, dashboards, analytics and streaming."""

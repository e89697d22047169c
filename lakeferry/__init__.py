"""Spark jobs that move tables between databases and a data lake and keep them consistent."""

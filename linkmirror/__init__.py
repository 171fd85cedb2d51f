"""Spark jobs that mirror a device listing into stored tables and plan device-link changes."""

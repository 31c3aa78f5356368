"""Sinks: topics, rolling text files, changelog folders and the console."""

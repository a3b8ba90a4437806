"""Output sinks: named files for users and results pages, and persisted tables for later runs."""

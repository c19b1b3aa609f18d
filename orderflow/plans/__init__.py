"""End-to-end jobs: the three layers with their sinks, the warehouse export and the command line."""

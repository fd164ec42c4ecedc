"""End-to-end jobs that take messages and a config and write artifacts to an output directory."""

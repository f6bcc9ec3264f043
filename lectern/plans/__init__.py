"""End-to-end jobs that combine operators and models and publish their outputs under a given path."""

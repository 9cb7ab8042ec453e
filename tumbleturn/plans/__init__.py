"""Multi-step jobs that read, validate and publish data sets."""

"""Season analytics built on the reporting views."""

"""Star build and the analytics over it."""

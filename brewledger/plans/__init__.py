"""End-to-end jobs that bind the operators to the sales warehouse's tables."""

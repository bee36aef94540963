"""Column functions: IPv4 and CIDR arithmetic, exact money sums, event-line parsing."""

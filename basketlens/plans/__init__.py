"""Report and job plans over the purchase, event-line and geo tables."""

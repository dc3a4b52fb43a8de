"""Graph analytics on arrivals: traveller record linkage, airport clustering and origin-to-state flows."""

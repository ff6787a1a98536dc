"""DataFrame operators: current billing, price rules, rosters, products, line classes, overview, exports and refreshes."""

"""Table definitions, transforms and load jobs for the orders and customers warehouse."""

"""Sales, customer and order-history reports on top of the warehouse."""

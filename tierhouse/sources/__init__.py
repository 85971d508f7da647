"""I/O for landing tables, warehouse tables, seed files and the catalog."""

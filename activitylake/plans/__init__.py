"""The event table, its metric views and the load jobs."""

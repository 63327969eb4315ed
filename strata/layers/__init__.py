"""The landing, bronze, silver and gold layers, and the current view that reports build on."""

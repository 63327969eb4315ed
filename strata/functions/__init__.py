"""Column expressions shared by all layers. They behave the same in batch and streaming queries."""

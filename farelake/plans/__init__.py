"""Dataset definitions, their dependencies, and the updates that refresh them."""

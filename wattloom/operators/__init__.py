"""Generic DataFrame transformations, independent of the electricity domain."""

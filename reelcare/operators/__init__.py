"""Generic DataFrame operators, independent of the film and claims domains."""

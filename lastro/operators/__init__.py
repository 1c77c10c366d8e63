"""DataFrame transformations: generic operators in this package, business rules in subpackages."""
